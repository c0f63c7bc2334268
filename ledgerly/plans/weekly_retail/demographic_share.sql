-- Yearly share of sales by demographic, unrounded.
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
           SUM(CASE WHEN demographic = 'Families' THEN sales ELSE 0 END) AS fam,
           SUM(CASE WHEN demographic = 'Couples' THEN sales ELSE 0 END) AS cou,
           SUM(CASE WHEN demographic = 'unknown' THEN sales ELSE 0 END) AS unk,
           SUM(sales) AS total
    FROM clean WHERE to_date IS NOT NULL
    GROUP BY calendar_year
)
SELECT calendar_year,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * fam::DOUBLE / total::DOUBLE END AS pct_sales_family,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * cou::DOUBLE / total::DOUBLE END AS pct_sales_couples,
       CASE WHEN total <> 0 THEN 100.0::DOUBLE * unk::DOUBLE / total::DOUBLE END AS pct_sales_unknown
FROM per_year
