-- Legacy weekly popularity lines of weeks 3..7, added per kind and item.
WITH f AS (
    SELECT regexp_extract(path, '([^/]+)/[^/]*$', 1) AS folder, line FROM legacy_outputs
), p AS (
    SELECT CASE WHEN folder LIKE '%Product%' THEN 'product' ELSE 'depot' END AS kind,
           CAST(regexp_extract(folder, '^week([0-9]+)', 1) AS INTEGER) AS week,
           CAST(regexp_extract(line, '^\(([-0-9]+), ([-0-9]+)\)$', 1) AS BIGINT) AS item_id,
           CAST(regexp_extract(line, '^\(([-0-9]+), ([-0-9]+)\)$', 2) AS BIGINT) AS popularity
    FROM f WHERE regexp_matches(folder, '^week[0-9]+(Product|Depot)Popularity$')
      AND regexp_matches(line, '^\([-0-9]+, [-0-9]+\)$')
)
SELECT kind, item_id, sum(popularity)::BIGINT AS popularity FROM p WHERE week BETWEEN 3 AND 7 GROUP BY ALL
