-- Pairs of items on one visit, and their visits against those expected by chance.
WITH bought AS (
    SELECT DISTINCT customer_id, order_date, product_id, product_name FROM diner_sales JOIN diner_menu USING (product_id)
), single AS (
    SELECT product_id, COUNT(*) AS visits FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS pa, a.product_name AS na, b.product_id AS pb, b.product_name AS nb, COUNT(*) AS n
    FROM bought a JOIN bought b
      ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT pa AS product_id_a, na AS product_name_a, pb AS product_id_b, nb AS product_name_b, n AS visits_together,
       CAST(n AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, order_date FROM bought))
           / (CAST(x.visits AS DOUBLE) * y.visits) AS lift
FROM pairs JOIN single x ON x.product_id = pa JOIN single y ON y.product_id = pb
