-- Legacy weekly pair-count lines of weeks 3..7, added in both directions per kind.
WITH f AS (
    SELECT regexp_extract(path, '([^/]+)/[^/]*$', 1) AS folder, line FROM legacy_outputs
), p AS (
    SELECT CASE WHEN folder LIKE '%Product%' THEN 'product' ELSE 'depot' END AS kind,
           CAST(regexp_extract(folder, '^week([0-9]+)', 1) AS INTEGER) AS week,
           CAST(regexp_extract(line, '^\(([-0-9]+)#([-0-9]+),([-0-9]+)\)$', 1) AS BIGINT) AS a,
           CAST(regexp_extract(line, '^\(([-0-9]+)#([-0-9]+),([-0-9]+)\)$', 2) AS BIGINT) AS b,
           CAST(regexp_extract(line, '^\(([-0-9]+)#([-0-9]+),([-0-9]+)\)$', 3) AS BIGINT) AS n
    FROM f WHERE regexp_matches(folder, '^week[0-9]+(Product|Depot)Matrix$')
      AND regexp_matches(line, '^\([-0-9]+#[-0-9]+,[-0-9]+\)$')
)
SELECT kind, item_id, related_id, sum(n)::BIGINT AS weight
FROM (SELECT kind, a AS item_id, b AS related_id, n FROM p WHERE week BETWEEN 3 AND 7
      UNION ALL SELECT kind, b, a, n FROM p WHERE week BETWEEN 3 AND 7)
GROUP BY ALL HAVING sum(n) > 0
