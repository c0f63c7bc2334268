-- Mean minutes from first order time to pickup per runner.
WITH trips AS (
    SELECT order_id, runner_id,
           CASE WHEN pickup_time = 'null' THEN NULL
                ELSE CAST(strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_time,
           CAST(NULLIF(regexp_extract(distance, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS distance,
           CAST(NULLIF(regexp_extract(duration, '^\s*([0-9]+)', 1), '') AS INTEGER) AS duration,
           CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
    FROM (SELECT DISTINCT * FROM runner_orders) r
), per_order AS (
    SELECT order_id, COUNT(*) AS pizzas, MIN(order_time) AS order_time, MIN(customer_id) AS customer_id
    FROM customer_orders GROUP BY order_id
), picked AS (
    SELECT t.runner_id, p.pizzas, (epoch_us(t.pickup_time) - epoch_us(p.order_time)) / 60000000.0 AS wait
    FROM trips t JOIN per_order p ON p.order_id = t.order_id
    WHERE t.cancellation IS NULL AND t.pickup_time IS NOT NULL
)
SELECT runner_id, AVG(wait) AS avg_pickup_minutes FROM picked GROUP BY runner_id
