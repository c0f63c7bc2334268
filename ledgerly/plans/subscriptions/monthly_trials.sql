-- Distinct trial rows per month of start.
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS sub_count
FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) e
WHERE plan_id = 0 AND start_date IS NOT NULL
GROUP BY 1
