-- Customers with a pro monthly row directly followed by basic monthly within 2020.
WITH events AS (
    SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
    WHERE start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
), ordered AS (
    SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS LAST) AS next_plan
    FROM events
)
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers_downgrade
FROM ordered WHERE plan_id = 2 AND next_plan = 1
