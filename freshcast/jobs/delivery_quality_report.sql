-- Per-week profile of delivery lines with 7 days of allowed lateness.
WITH per_line AS (
    SELECT week, line_id, count(*) AS copies, any_value(demand) AS demand, any_value(received_at) AS received_at,
           any_value(client_id) AS client_id, any_value(product_id) AS product_id
    FROM deliveries GROUP BY week, line_id
)
SELECT week, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines, (sum(copies) - count(*))::BIGINT AS reloaded,
       count(*) FILTER (WHERE demand IS NULL)::BIGINT AS null_demand,
       count(*) FILTER (WHERE demand = 0)::BIGINT AS zero_demand,
       count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2026-01-12 00:00:00+00' + to_days(7 * (week - 3)) + INTERVAL 7 DAY)::BIGINT AS late_lines,
       count(DISTINCT client_id)::BIGINT AS clients, count(DISTINCT product_id)::BIGINT AS products,
       sum(coalesce(demand, 0))::BIGINT AS total_demand
FROM per_line GROUP BY week
