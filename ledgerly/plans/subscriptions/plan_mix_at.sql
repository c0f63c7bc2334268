-- Customers per current plan at 2020-12-31 and percent of all customers, 2 dp.
WITH upto AS (
    SELECT * FROM subscriptions WHERE start_date <= DATE '2020-12-31'
), latest AS (
    SELECT customer_id, MAX(start_date) AS d FROM upto GROUP BY customer_id
), current AS (
    SELECT u.customer_id, MAX(u.plan_id) AS plan_id
    FROM upto u JOIN latest l ON l.customer_id = u.customer_id AND l.d = u.start_date
    GROUP BY u.customer_id
), per_plan AS (
    SELECT plan_id, COUNT(*) AS customers FROM current GROUP BY plan_id
), everyone AS (
    SELECT COUNT(DISTINCT customer_id) AS n FROM subscriptions
)
SELECT plan_id, CAST(customers AS BIGINT) AS customers, CASE WHEN n <> 0 THEN CAST(CAST(sign(customers) * sign(n) * ((CAST(20000 AS HUGEINT) * abs(customers) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS percentage
FROM per_plan, everyone
