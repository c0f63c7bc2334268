-- Pizzas per weekday name.
SELECT rpad(lower(dayname(order_time)), 9, ' ') AS day_of_week, CAST(COUNT(*) AS BIGINT) AS pizza_sold FROM customer_orders GROUP BY 1
