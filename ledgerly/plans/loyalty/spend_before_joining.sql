-- Distinct item names and total spend of each member strictly before joining.
WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM diner_members
)
SELECT s.customer_id AS id,
       CAST(COUNT(DISTINCT m.product_name) AS BIGINT) AS total_orders,
       CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_sales s
JOIN members b ON b.customer_id = s.customer_id
JOIN diner_menu m ON m.product_id = s.product_id
WHERE s.order_date < b.join_date
GROUP BY s.customer_id
