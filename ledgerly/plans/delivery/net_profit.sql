-- Delivered revenue less $0.30 per km for each pizza carried, 2 dp.
WITH trips AS (
    SELECT order_id, runner_id,
           CASE WHEN pickup_time = 'null' THEN NULL
                ELSE CAST(strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_time,
           CAST(NULLIF(regexp_extract(distance, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS distance,
           CAST(NULLIF(regexp_extract(duration, '^\s*([0-9]+)', 1), '') AS INTEGER) AS duration,
           CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
    FROM (SELECT DISTINCT * FROM runner_orders) r
)
SELECT CAST(round(CAST(SUM(CASE l.pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 ELSE 0 END) AS DECIMAL(38, 4))
                  - SUM(CAST(t.distance AS DECIMAL(20, 4)) * CAST(0.30 AS DECIMAL(3, 2))), 2) AS DOUBLE) AS profit
FROM customer_orders l JOIN trips t ON t.order_id = l.order_id
WHERE t.distance IS NOT NULL
