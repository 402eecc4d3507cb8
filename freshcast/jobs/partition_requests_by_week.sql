-- Every forecast request, unchanged.
SELECT id, week, depot_id, channel_id, route_id, client_id, product_id FROM forecast_requests
