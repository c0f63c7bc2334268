-- Appearances of each topping id in exclusions.
SELECT topping_id, CAST(COUNT(*) AS BIGINT) AS count_exclusion FROM (
    SELECT CAST(trim(x) AS INTEGER) AS topping_id
    FROM customer_orders, unnest(string_split(trim(exclusions), ',')) AS u(x)
    WHERE NOT (exclusions IS NULL OR exclusions IN ('', 'null')) AND trim(x) <> ''
) e GROUP BY topping_id
