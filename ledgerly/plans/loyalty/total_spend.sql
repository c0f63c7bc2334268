-- Sum of menu prices per customer; NULL when no purchase is priced.
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_sales s
LEFT JOIN diner_menu m ON m.product_id = s.product_id
GROUP BY s.customer_id
