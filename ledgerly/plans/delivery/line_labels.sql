-- Each order line labelled 'Name - Exclude a, b - Extra c' with the names on file, in list order.
WITH names AS (
    SELECT DISTINCT entry_id AS pizza_id, name AS pizza_name FROM delivery_register WHERE entry_kind = 'pizza'
), toppings AS (
    SELECT DISTINCT entry_id AS topping_id, name AS topping_name FROM delivery_register WHERE entry_kind = 'topping'
), lines AS (
    SELECT order_id, pizza_id,
           CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras
    FROM customer_orders
), lists AS (
    SELECT DISTINCT exclusions AS list FROM lines WHERE exclusions IS NOT NULL
    UNION
    SELECT DISTINCT extras FROM lines WHERE extras IS NOT NULL
), items AS (
    SELECT list, CAST(trim(x) AS INTEGER) AS topping_id, pos
    FROM lists, unnest(string_split(trim(list), ',')) WITH ORDINALITY AS u(x, pos)
    WHERE trim(x) <> ''
), named AS (
    SELECT i.list, string_agg(coalesce(t.topping_name, 'Topping ' || i.topping_id), ', ' ORDER BY i.pos) AS names
    FROM items i LEFT JOIN toppings t ON t.topping_id = i.topping_id
    GROUP BY i.list
)
SELECT l.order_id, l.pizza_id, l.exclusions, l.extras,
       CASE WHEN l.pizza_id IS NOT NULL THEN concat_ws(' - ', coalesce(n.pizza_name, 'Pizza ' || l.pizza_id),
            CASE WHEN ex.names <> '' THEN 'Exclude ' || ex.names END,
            CASE WHEN et.names <> '' THEN 'Extra ' || et.names END) END AS pizza_type
FROM lines l
LEFT JOIN names n ON n.pizza_id = l.pizza_id
LEFT JOIN named ex ON ex.list = l.exclusions
LEFT JOIN named et ON et.list = l.extras
