-- Customers of each starting month who still subscribe k months later, from every customer's state at every mark.
WITH event AS (
    SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE plan_id IS NOT NULL AND start_date IS NOT NULL
), first AS (
    SELECT customer_id, MIN(start_date) AS began FROM event GROUP BY customer_id
), mark AS (
    SELECT customer_id, began, k, CAST(began + to_months(CAST(k AS INT)) AS DATE) AS at
    FROM first, range(0, (SELECT datediff('month', MIN(start_date), MAX(start_date)) + 1 FROM event)) t(k)
    WHERE began + to_months(CAST(k AS INT)) <= (SELECT MAX(start_date) FROM event)
), state AS (
    SELECT m.customer_id, m.began, m.k, MAX({'d': e.start_date, 'p': e.plan_id}).p AS plan_id
    FROM mark m JOIN event e ON e.customer_id = m.customer_id AND e.start_date <= m.at GROUP BY ALL
), total AS (
    SELECT CAST(date_trunc('month', began) AS DATE) AS cohort, CAST(k AS INT) AS month_number, COUNT(*) AS customers,
           COUNT(*) FILTER (plan_id <> 4) AS retained
    FROM state GROUP BY ALL
)
SELECT cohort, month_number, customers, retained,
       CAST(CAST((CAST(20000 AS HUGEINT) * retained + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS retention_pct
FROM total
