-- Every purchase with item, price and membership on the order date.
WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM diner_members
)
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN b.join_date IS NOT NULL AND s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS member
FROM diner_sales s
LEFT JOIN members b ON b.customer_id = s.customer_id
LEFT JOIN diner_menu m ON m.product_id = s.product_id
