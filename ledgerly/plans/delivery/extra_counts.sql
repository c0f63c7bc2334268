-- Appearances of each topping id in extras.
SELECT topping_id, CAST(COUNT(*) AS BIGINT) AS tally FROM (
    SELECT CAST(trim(x) AS INTEGER) AS topping_id
    FROM customer_orders, unnest(string_split(trim(extras), ',')) AS u(x)
    WHERE NOT (extras IS NULL OR extras IN ('', 'null')) AND trim(x) <> ''
) e GROUP BY topping_id
