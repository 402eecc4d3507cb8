-- One row per distinct line_id with all its columns.
SELECT line_id, any_value(week) AS week, any_value(depot_id) AS depot_id, any_value(channel_id) AS channel_id,
       any_value(route_id) AS route_id, any_value(client_id) AS client_id, any_value(product_id) AS product_id,
       any_value(sale_units) AS sale_units, any_value(sale_amount) AS sale_amount,
       any_value(return_units) AS return_units, any_value(return_amount) AS return_amount,
       any_value(demand) AS demand, any_value(received_at) AS received_at
FROM deliveries GROUP BY line_id
