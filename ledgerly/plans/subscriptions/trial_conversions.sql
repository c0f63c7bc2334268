-- Plan right after the first trial: customers and percent of all customers, 2 dp.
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
), per_plan AS (
    SELECT next_plan, COUNT(*) AS conversions FROM after_trial GROUP BY next_plan
)
SELECT next_plan, CAST(conversions AS BIGINT) AS conversions,
       CASE WHEN n <> 0 THEN CAST(CAST(sign(conversions) * sign(n) * ((CAST(20000 AS HUGEINT) * abs(conversions) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS conversion_rate
FROM per_plan, everyone
