-- All pizzas at base price plus $1 for one extra, $2 for more.
WITH n AS (
    SELECT pizza_id,
           CASE WHEN (extras IS NULL OR extras IN ('', 'null')) THEN 0
                ELSE len(list_filter(string_split(trim(extras), ','), lambda x: trim(x) <> '')) END AS n_extras
    FROM customer_orders
)
SELECT CAST(SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END
                + CASE WHEN n_extras >= 2 THEN 2 WHEN n_extras = 1 THEN 1 ELSE 0 END) AS BIGINT) AS revenue
FROM n
