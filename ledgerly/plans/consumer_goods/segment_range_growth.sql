-- Distinct products sold per segment in fiscal 2021 and 2020; segments without 2021 sales are left out.
WITH sold AS (
    SELECT p.segment, s.fiscal_year, s.product_code
    FROM fact_sales_monthly s
    JOIN dim_product p ON p.product_code = s.product_code
    WHERE s.fiscal_year IN (2020, 2021)
), y1 AS (
    SELECT segment, COUNT(DISTINCT product_code) AS c1 FROM sold WHERE fiscal_year = 2021 GROUP BY segment
), y0 AS (
    SELECT segment, COUNT(DISTINCT product_code) AS c0 FROM sold WHERE fiscal_year = 2020 GROUP BY segment
)
SELECT y1.segment,
       CAST(y1.c1 AS BIGINT) AS product_count_2021,
       CAST(y0.c0 AS BIGINT) AS product_count_2020,
       CAST(y1.c1 - y0.c0 AS BIGINT) AS difference
FROM y1 LEFT JOIN y0 ON y0.segment = y1.segment
