-- Ceiling of the mean days from first trial to first annual plan.
WITH firsts AS (
    SELECT customer_id,
           MIN(CASE WHEN plan_id = 0 THEN start_date END) AS trial,
           MIN(CASE WHEN plan_id = 3 THEN start_date END) AS annual
    FROM subscriptions WHERE start_date IS NOT NULL
    GROUP BY customer_id
), days AS (
    SELECT customer_id, annual - trial AS days FROM firsts WHERE trial IS NOT NULL AND annual IS NOT NULL
)
SELECT CAST(ceil(AVG(days)) AS BIGINT) AS avg_days FROM days
