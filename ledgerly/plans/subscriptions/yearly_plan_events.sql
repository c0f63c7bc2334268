-- Distinct plan events per calendar year.
SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS events
FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) e
GROUP BY 1
