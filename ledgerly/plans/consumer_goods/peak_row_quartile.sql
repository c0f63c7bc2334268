-- Four equal-count buckets of fiscal 2020 rows in (date, product, customer, quantity) order; the largest bucket.
WITH numbered AS (
    SELECT sold_quantity,
           NTILE(4) OVER (ORDER BY date NULLS FIRST, product_code NULLS FIRST,
                                   customer_code NULLS FIRST, sold_quantity NULLS FIRST) AS bucket
    FROM fact_sales_monthly
    WHERE fiscal_year = 2020
)
SELECT CAST(bucket AS INTEGER) AS quarter, CAST(SUM(sold_quantity) AS BIGINT) AS total_sold_quantity
FROM numbered
GROUP BY bucket
ORDER BY total_sold_quantity DESC NULLS LAST, quarter
LIMIT 1
