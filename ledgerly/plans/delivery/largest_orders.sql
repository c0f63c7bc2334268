-- Delivered orders with the most pizzas.
WITH counts AS (
    SELECT order_id, COUNT(*) AS n FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null'))
    GROUP BY order_id
)
SELECT order_id, CAST(n AS BIGINT) AS orders, 1 AS ranking FROM counts WHERE n = (SELECT MAX(n) FROM counts)
