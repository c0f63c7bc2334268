-- One row per trip with a duration: customer, runner, rating, times, speed, pizzas.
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
)
SELECT t.order_id, p.customer_id, t.runner_id, CASE WHEN t.cancellation IS NULL THEN '3' END AS rating,
       p.order_time, t.pickup_time,
       (epoch_us(t.pickup_time) - epoch_us(p.order_time)) / 60000000.0 AS time_to_pickup,
       t.duration, CASE WHEN t.duration <> 0 THEN CAST((12000 * CAST(round(t.distance * 10000) AS HUGEINT) + 10000 * abs(t.duration))
                 // (20000 * abs(t.duration)) AS DOUBLE) / 100 END AS avg_speed, CAST(coalesce(p.pizzas, 0) AS BIGINT) AS total_pizza
FROM trips t LEFT JOIN per_order p ON p.order_id = t.order_id
WHERE t.duration IS NOT NULL
