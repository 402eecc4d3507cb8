-- Per week-8 line: the client's depot demand in weeks 3..7, 0 when absent.
WITH lines AS (
    SELECT line_id, any_value(week) AS week, any_value(client_id) AS client_id,
           any_value(product_id) AS product_id, any_value(depot_id) AS depot_id,
           coalesce(any_value(demand), 0) AS demand
    FROM deliveries GROUP BY line_id
),
d AS (SELECT week, client_id, depot_id AS item, sum(demand) AS d FROM lines WHERE week BETWEEN 3 AND 7 GROUP BY ALL)
SELECT t.line_id,
       coalesce(max(CASE WHEN d.week = 3 THEN d.d END), 0)::BIGINT AS lag_1,
       coalesce(max(CASE WHEN d.week = 4 THEN d.d END), 0)::BIGINT AS lag_2,
       coalesce(max(CASE WHEN d.week = 5 THEN d.d END), 0)::BIGINT AS lag_3,
       coalesce(max(CASE WHEN d.week = 6 THEN d.d END), 0)::BIGINT AS lag_4,
       coalesce(max(CASE WHEN d.week = 7 THEN d.d END), 0)::BIGINT AS lag_5
FROM lines t LEFT JOIN d ON d.client_id = t.client_id AND d.item = t.depot_id
WHERE t.week = 8 GROUP BY t.line_id
