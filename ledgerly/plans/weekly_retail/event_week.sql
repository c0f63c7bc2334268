-- The ISO week number under which 2020-06-15 is reported.
SELECT DISTINCT CAST(weekofyear(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS week_num
FROM weekly_sales
WHERE CAST(strptime(week_date, '%d/%m/%y') AS DATE) = DATE '2020-06-15'
