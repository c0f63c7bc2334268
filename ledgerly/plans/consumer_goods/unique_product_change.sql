-- Distinct products sold in fiscal 2020 and 2021 and the percentage increase, 2 dp.
WITH counts AS (
    SELECT COUNT(DISTINCT CASE WHEN fiscal_year = 2020 THEN product_code END) AS c0,
           COUNT(DISTINCT CASE WHEN fiscal_year = 2021 THEN product_code END) AS c1
    FROM fact_sales_monthly
)
SELECT CAST(c0 AS BIGINT) AS unique_products_2020,
       CAST(c1 AS BIGINT) AS unique_products_2021,
       CASE WHEN c0 <> 0 THEN CAST(
           CAST(sign(c1 - c0) * ((20000 * abs(CAST(c1 - c0 AS HUGEINT)) + c0) // (2 * c0)) AS DECIMAL(20, 0))
           * 0.01 AS DECIMAL(20, 2)) END AS percentage_chg
FROM counts
