-- Revenue of pizzas on trips with a distance, less $0.30 per km paid once per trip, 2 dp.
WITH trips AS (
    SELECT DISTINCT order_id,
           CAST(NULLIF(regexp_extract(distance, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS distance
    FROM runner_orders
), per_order AS (
    SELECT order_id, SUM(CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 ELSE 0 END) AS income
    FROM customer_orders GROUP BY order_id
)
SELECT CAST(round(CAST(SUM(p.income) AS DECIMAL(38, 4))
                  - SUM(CAST(t.distance AS DECIMAL(20, 4)) * CAST(0.30 AS DECIMAL(3, 2))), 2) AS DOUBLE) AS profit
FROM per_order p JOIN trips t ON t.order_id = p.order_id
WHERE t.distance IS NOT NULL
