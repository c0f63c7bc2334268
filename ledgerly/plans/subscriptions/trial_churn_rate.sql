-- Percent of all customers whose row after the first trial is a churn, 1 dp.
WITH events AS (
    SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE start_date IS NOT NULL
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS LAST) AS pos,
           LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS LAST) AS next_plan
    FROM events
), first_trial AS (
    SELECT customer_id, MIN(pos) AS pos FROM ordered WHERE plan_id = 0 GROUP BY customer_id
), after_trial AS (
    SELECT o.customer_id, o.next_plan FROM ordered o JOIN first_trial f ON f.customer_id = o.customer_id AND f.pos = o.pos
), everyone AS (
    SELECT COUNT(DISTINCT customer_id) AS n FROM subscriptions
), c AS (
    SELECT COUNT(*) FILTER (WHERE next_plan = 4) AS churned FROM after_trial
)
SELECT CASE WHEN n <> 0 THEN CAST(CAST(sign(churned) * sign(n) * ((CAST(2000 AS HUGEINT) * abs(churned) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1)) END AS churn_rate_from_free FROM c, everyone
