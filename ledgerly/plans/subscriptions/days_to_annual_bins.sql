-- Customers and mean days to the annual plan in 30-day bins.
WITH firsts AS (
    SELECT customer_id,
           MIN(CASE WHEN plan_id = 0 THEN start_date END) AS trial,
           MIN(CASE WHEN plan_id = 3 THEN start_date END) AS annual
    FROM subscriptions WHERE start_date IS NOT NULL
    GROUP BY customer_id
), days AS (
    SELECT customer_id, annual - trial AS days FROM firsts WHERE trial IS NOT NULL AND annual IS NOT NULL
)
SELECT CAST(CASE WHEN days < 0 THEN 0 WHEN days >= 360 THEN 13 ELSE days // 30 + 1 END AS INTEGER) AS bin,
       CAST(COUNT(*) AS BIGINT) AS customers, AVG(days)::DOUBLE AS avg_days
FROM days GROUP BY 1
