-- Weekly product and depot popularity (sum of demand).
WITH lines AS (
    SELECT line_id, any_value(week) AS week, any_value(client_id) AS client_id,
           any_value(product_id) AS product_id, any_value(depot_id) AS depot_id,
           coalesce(any_value(demand), 0) AS demand
    FROM deliveries GROUP BY line_id
)
SELECT 'product' AS kind, week, product_id AS item_id, sum(demand)::BIGINT AS popularity FROM lines GROUP BY ALL
UNION ALL
SELECT 'depot', week, depot_id, sum(demand)::BIGINT FROM lines GROUP BY ALL
