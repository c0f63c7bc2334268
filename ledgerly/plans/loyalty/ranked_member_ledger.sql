-- The member ledger with the date rank of member purchases within each customer.
WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM diner_members
), ledger AS (
    SELECT s.customer_id, s.order_date, m.product_name, m.price,
           CASE WHEN b.join_date IS NOT NULL AND s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS member
    FROM diner_sales s
    LEFT JOIN members b ON b.customer_id = s.customer_id
    LEFT JOIN diner_menu m ON m.product_id = s.product_id
)
SELECT customer_id, order_date, product_name, price, member,
       CAST(CASE WHEN member = 'Y'
                 THEN RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER) AS ranking
FROM ledger
