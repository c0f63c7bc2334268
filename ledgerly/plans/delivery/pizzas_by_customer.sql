-- Pizzas per customer and type.
SELECT customer_id, pizza_id, CAST(COUNT(*) AS BIGINT) AS orders FROM customer_orders GROUP BY customer_id, pizza_id
