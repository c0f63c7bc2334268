-- Purchases on each member's earliest order date strictly after the join date (a bag).
WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM diner_members
), after_join AS (
    SELECT s.customer_id, s.order_date, m.product_name,
           RANK() OVER (PARTITION BY s.customer_id ORDER BY s.order_date) AS r
    FROM diner_sales s
    JOIN members b ON b.customer_id = s.customer_id
    JOIN diner_menu m ON m.product_id = s.product_id
    WHERE s.order_date > b.join_date
)
SELECT customer_id AS id, product_name AS name FROM after_join WHERE r = 1
