-- Payments owed for plans 1 and 2 (monthly) and 3 (yearly) while each plan holds.
WITH changes AS (
    SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions
    WHERE plan_id IS NOT NULL AND start_date IS NOT NULL GROUP BY customer_id, start_date
), held AS (
    SELECT *, COALESCE(LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1,
                       (SELECT MAX(start_date) FROM changes)) AS until FROM changes
), due AS (
    SELECT customer_id, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS payment_date, plan_id, until,
           CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199 END AS DECIMAL(10, 2)) AS amount
    FROM held, range(0, 600) months(k)
    WHERE plan_id IN (1, 2) OR (plan_id = 3 AND k % 12 = 0)
)
SELECT customer_id, payment_date, plan_id, amount FROM due WHERE payment_date <= until
