-- Per product with quantities in fiscal 2020 and 2021: 100*(q2021 - q2020)/q2021, half away from zero, 2 dp.
WITH per_product AS (
    SELECT product_code,
           SUM(CASE WHEN fiscal_year = 2020 THEN sold_quantity END) AS q0,
           SUM(CASE WHEN fiscal_year = 2021 THEN sold_quantity END) AS q1
    FROM fact_sales_monthly
    WHERE fiscal_year IN (2020, 2021)
    GROUP BY product_code
)
SELECT product_code,
       CAST(q0 AS BIGINT) AS products_2020,
       CAST(q1 AS BIGINT) AS products_2021,
       CASE WHEN q1 <> 0 THEN CAST(
           CAST(sign(q1 - q0) * sign(q1) * ((20000 * abs(CAST(q1 - q0 AS HUGEINT)) + abs(q1)) // (2 * abs(q1)))
                AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) END AS percentage_chg
FROM per_product
WHERE q0 IS NOT NULL AND q1 IS NOT NULL
