-- Purchases per menu item, 0 when never bought.
SELECT m.product_name, CAST(COUNT(s.product_id) AS BIGINT) AS sales_per_dish
FROM diner_menu m
LEFT JOIN diner_sales s ON s.product_id = m.product_id
GROUP BY m.product_id, m.product_name
