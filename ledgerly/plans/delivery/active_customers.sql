-- Distinct customers per day over the last 1, 7 and 28 days.
WITH orders AS (
    SELECT DISTINCT customer_id, CAST(order_time AS DATE) AS ordered FROM customer_orders
), calendar AS (
    SELECT CAST(unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY)) AS DATE) AS day FROM orders
)
SELECT day,
       COUNT(DISTINCT CASE WHEN ordered = day THEN customer_id END) AS active_1,
       COUNT(DISTINCT CASE WHEN ordered > day - 7 THEN customer_id END) AS active_7,
       COUNT(DISTINCT customer_id) AS active_28
FROM calendar
LEFT JOIN orders ON ordered BETWEEN day - 27 AND day
GROUP BY day
