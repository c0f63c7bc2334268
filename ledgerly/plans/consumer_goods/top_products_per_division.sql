-- Top three dense ranks of products by fiscal 2021 sold quantity within each division.
WITH per_product AS (
    SELECT p.division, s.product_code, p.product, SUM(s.sold_quantity) AS total
    FROM fact_sales_monthly s
    JOIN dim_product p ON p.product_code = s.product_code
    WHERE s.fiscal_year = 2021
    GROUP BY p.division, s.product_code, p.product
), ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY division ORDER BY total DESC) AS rank_order
    FROM per_product
    WHERE total IS NOT NULL
)
SELECT division, product_code, product, CAST(total AS BIGINT) AS total_sold_quantity,
       CAST(rank_order AS INTEGER) AS rank_order
FROM ranked
WHERE rank_order <= 3
