-- Depot demand over history weeks 3..7.
WITH lines AS (
    SELECT line_id, any_value(week) AS week, any_value(client_id) AS client_id,
           any_value(product_id) AS product_id, any_value(depot_id) AS depot_id,
           coalesce(any_value(demand), 0) AS demand
    FROM deliveries GROUP BY line_id
)
SELECT depot_id, sum(demand)::BIGINT AS popularity FROM lines WHERE week BETWEEN 3 AND 7 GROUP BY ALL
