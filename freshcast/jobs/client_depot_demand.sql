-- Weekly demand per client and depot over all products.
WITH lines AS (
    SELECT line_id, any_value(week) AS week, any_value(client_id) AS client_id,
           any_value(product_id) AS product_id, any_value(depot_id) AS depot_id,
           coalesce(any_value(demand), 0) AS demand
    FROM deliveries GROUP BY line_id
)
SELECT week, client_id, depot_id, sum(demand)::BIGINT AS demand FROM lines GROUP BY ALL
