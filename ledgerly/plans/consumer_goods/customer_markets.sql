-- Distinct markets of chain 'Brightlane Direct' in region 'APAC', exact text.
SELECT DISTINCT market
FROM dim_customer
WHERE customer = 'Brightlane Direct' AND region = 'APAC' AND market IS NOT NULL
