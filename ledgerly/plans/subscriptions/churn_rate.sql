-- Percent of customers who ever churned, 1 dp.
WITH c AS (
    SELECT COUNT(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) AS churned,
           COUNT(DISTINCT customer_id) AS n
    FROM subscriptions
)
SELECT CASE WHEN n <> 0 THEN CAST(CAST(sign(churned) * sign(n) * ((CAST(2000 AS HUGEINT) * abs(churned) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1)) END AS churn_rate FROM c
