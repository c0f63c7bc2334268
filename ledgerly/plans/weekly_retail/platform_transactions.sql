-- Transactions per platform.
SELECT platform, CAST(SUM(transactions) AS BIGINT) AS total_transactions FROM weekly_sales GROUP BY platform
