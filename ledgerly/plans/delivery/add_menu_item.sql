-- The menu on file and a new pizza with all twelve toppings; every recipe list is written '1, 2, 3'.
WITH pizzas AS (
    SELECT DISTINCT entry_id AS pizza_id, name AS pizza_name, toppings FROM delivery_register WHERE entry_kind = 'pizza'
)
SELECT pizza_id, pizza_name, array_to_string(regexp_extract_all(coalesce(toppings, ''), '[0-9]+'), ', ') AS toppings FROM pizzas
UNION ALL
SELECT max(pizza_id) + 1, 'Supreme Pizza', '1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12' FROM pizzas
