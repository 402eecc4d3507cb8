-- Pairs each client basket contributes: distinct items a < b, and (a, a) for repeated items.
WITH lines AS (
    SELECT line_id, any_value(week) AS week, any_value(client_id) AS client_id,
           any_value(product_id) AS product_id, any_value(depot_id) AS depot_id,
           coalesce(any_value(demand), 0) AS demand
    FROM deliveries GROUP BY line_id
),
items AS (
    SELECT 'product' AS kind, week, client_id, product_id AS item, count(*) AS n FROM lines GROUP BY ALL
    UNION ALL
    SELECT 'depot', week, client_id, depot_id, count(*) FROM lines GROUP BY ALL
),
pairs AS (
    SELECT a.kind, a.week, a.client_id, a.item AS item_a, b.item AS item_b
    FROM items a JOIN items b ON a.kind = b.kind AND a.week = b.week AND a.client_id = b.client_id AND a.item < b.item
    UNION ALL
    SELECT kind, week, client_id, item, item FROM items WHERE n >= 2
)
SELECT kind, week, client_id, item_a, item_b FROM pairs
