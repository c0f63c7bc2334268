-- Pizzas, distinct orders and distinct customers.
SELECT CAST(COUNT(*) AS BIGINT) AS pizzas, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM customer_orders
