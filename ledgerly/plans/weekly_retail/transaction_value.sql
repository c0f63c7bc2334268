-- Ceiling of total sales over total transactions per year for Retail and Shopify.
WITH clean AS (
    SELECT CAST(strptime(week_date, '%d/%m/%y') AS DATE) AS to_date,
           CAST(weekofyear(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS week_num,
           CAST(month(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS month_num,
           CAST(year(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS calendar_year,
           region, platform,
           CASE WHEN segment = 'null' THEN 'unknown' ELSE segment END AS segment,
           CASE right(CASE WHEN segment = 'null' THEN 'unknown' ELSE segment END, 1)
                WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
           transactions, sales
    FROM weekly_sales
), per_year AS (
    SELECT calendar_year,
           SUM(CASE WHEN platform = 'Retail' THEN sales END) AS rs,
           SUM(CASE WHEN platform = 'Retail' THEN transactions END) AS rt,
           SUM(CASE WHEN platform = 'Shopify' THEN sales END) AS ss,
           SUM(CASE WHEN platform = 'Shopify' THEN transactions END) AS st
    FROM clean WHERE to_date IS NOT NULL AND sales IS NOT NULL
    GROUP BY calendar_year
)
SELECT calendar_year,
       CAST(CASE WHEN rt <> 0 THEN (CAST(rs AS HUGEINT) + rt - 1) // rt END AS BIGINT) AS atv_retail,
       CAST(CASE WHEN st <> 0 THEN (CAST(ss AS HUGEINT) + st - 1) // st END AS BIGINT) AS atv_shopify
FROM per_year
