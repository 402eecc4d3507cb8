-- Reference (DuckDB) for the feature table: history weeks 3, 4, 5, 6, 7.
WITH lines AS (
    SELECT line_id, any_value(week) AS week, any_value(client_id) AS client_id,
           any_value(product_id) AS product_id, any_value(depot_id) AS depot_id,
           coalesce(any_value(demand), 0) AS demand
    FROM deliveries GROUP BY line_id
),
hist(week, slot) AS (VALUES (3, 1), (4, 2), (5, 3), (6, 4), (7, 5)),
dp AS (
    SELECT h.slot, l.week, l.client_id, l.product_id AS item, sum(l.demand) AS d, count(*) AS n
    FROM lines l JOIN hist h ON l.week = h.week GROUP BY ALL
),
dd AS (
    SELECT h.slot, l.week, l.client_id, l.depot_id AS item, sum(l.demand) AS d, count(*) AS n
    FROM lines l JOIN hist h ON l.week = h.week GROUP BY ALL
),
cp AS (
    SELECT a.item AS a, b.item AS b, count(*) AS c FROM dp a JOIN dp b
      ON a.week = b.week AND a.client_id = b.client_id AND a.item < b.item GROUP BY ALL
    UNION ALL SELECT item, item, count(*) FROM dp WHERE n >= 2 GROUP BY ALL
),
cd AS (
    SELECT a.item AS a, b.item AS b, count(*) AS c FROM dd a JOIN dd b
      ON a.week = b.week AND a.client_id = b.client_id AND a.item < b.item GROUP BY ALL
    UNION ALL SELECT item, item, count(*) FROM dd WHERE n >= 2 GROUP BY ALL
),
wp AS (SELECT i, j, sum(c) AS w FROM (SELECT a AS i, b AS j, c FROM cp UNION ALL SELECT b, a, c FROM cp) GROUP BY ALL),
wd AS (SELECT i, j, sum(c) AS w FROM (SELECT a AS i, b AS j, c FROM cd UNION ALL SELECT b, a, c FROM cd) GROUP BY ALL),
pp AS (SELECT item, sum(d) AS pop FROM dp GROUP BY item),
pd AS (SELECT item, sum(d) AS pop FROM dd GROUP BY item),
t AS (SELECT line_id, client_id, product_id, depot_id, demand FROM lines WHERE week = 8),
g AS (SELECT t.line_id AS k, h.slot FROM t CROSS JOIN hist h),
rp AS (
    SELECT t.line_id AS k, x.slot, list(wp.w * x.d ORDER BY wp.w * x.d DESC) AS s
    FROM t JOIN dp x ON x.client_id = t.client_id JOIN wp ON wp.i = t.product_id AND wp.j = x.item
    GROUP BY ALL
),
rd AS (
    SELECT t.line_id AS k, x.slot, list(wd.w * x.d ORDER BY wd.w * x.d DESC) AS s
    FROM t JOIN dd x ON x.client_id = t.client_id JOIN wd ON wd.i = t.depot_id AND wd.j = x.item
    GROUP BY ALL
),
lp AS (SELECT t.line_id AS k, x.slot, x.d FROM t JOIN dp x ON x.client_id = t.client_id AND x.item = t.product_id),
ld AS (SELECT t.line_id AS k, x.slot, x.d FROM t JOIN dd x ON x.client_id = t.client_id AND x.item = t.depot_id)
SELECT t.line_id,
       coalesce(max(CASE WHEN g.slot = 1 THEN lp.d END), 0)::BIGINT AS h1_product,
       coalesce(max(CASE WHEN g.slot = 1 THEN rp.s[1] END), 0)::BIGINT AS h1_rel_product_1,
       coalesce(max(CASE WHEN g.slot = 1 THEN rp.s[2] END), 0)::BIGINT AS h1_rel_product_2,
       coalesce(max(CASE WHEN g.slot = 1 THEN rp.s[3] END), 0)::BIGINT AS h1_rel_product_3,
       coalesce(max(CASE WHEN g.slot = 1 THEN ld.d END), 0)::BIGINT AS h1_depot,
       coalesce(max(CASE WHEN g.slot = 1 THEN rd.s[1] END), 0)::BIGINT AS h1_rel_depot_1,
       coalesce(max(CASE WHEN g.slot = 2 THEN lp.d END), 0)::BIGINT AS h2_product,
       coalesce(max(CASE WHEN g.slot = 2 THEN rp.s[1] END), 0)::BIGINT AS h2_rel_product_1,
       coalesce(max(CASE WHEN g.slot = 2 THEN rp.s[2] END), 0)::BIGINT AS h2_rel_product_2,
       coalesce(max(CASE WHEN g.slot = 2 THEN rp.s[3] END), 0)::BIGINT AS h2_rel_product_3,
       coalesce(max(CASE WHEN g.slot = 2 THEN ld.d END), 0)::BIGINT AS h2_depot,
       coalesce(max(CASE WHEN g.slot = 2 THEN rd.s[1] END), 0)::BIGINT AS h2_rel_depot_1,
       coalesce(max(CASE WHEN g.slot = 3 THEN lp.d END), 0)::BIGINT AS h3_product,
       coalesce(max(CASE WHEN g.slot = 3 THEN rp.s[1] END), 0)::BIGINT AS h3_rel_product_1,
       coalesce(max(CASE WHEN g.slot = 3 THEN rp.s[2] END), 0)::BIGINT AS h3_rel_product_2,
       coalesce(max(CASE WHEN g.slot = 3 THEN rp.s[3] END), 0)::BIGINT AS h3_rel_product_3,
       coalesce(max(CASE WHEN g.slot = 3 THEN ld.d END), 0)::BIGINT AS h3_depot,
       coalesce(max(CASE WHEN g.slot = 3 THEN rd.s[1] END), 0)::BIGINT AS h3_rel_depot_1,
       coalesce(max(CASE WHEN g.slot = 4 THEN lp.d END), 0)::BIGINT AS h4_product,
       coalesce(max(CASE WHEN g.slot = 4 THEN rp.s[1] END), 0)::BIGINT AS h4_rel_product_1,
       coalesce(max(CASE WHEN g.slot = 4 THEN rp.s[2] END), 0)::BIGINT AS h4_rel_product_2,
       coalesce(max(CASE WHEN g.slot = 4 THEN rp.s[3] END), 0)::BIGINT AS h4_rel_product_3,
       coalesce(max(CASE WHEN g.slot = 4 THEN ld.d END), 0)::BIGINT AS h4_depot,
       coalesce(max(CASE WHEN g.slot = 4 THEN rd.s[1] END), 0)::BIGINT AS h4_rel_depot_1,
       coalesce(max(CASE WHEN g.slot = 5 THEN lp.d END), 0)::BIGINT AS h5_product,
       coalesce(max(CASE WHEN g.slot = 5 THEN rp.s[1] END), 0)::BIGINT AS h5_rel_product_1,
       coalesce(max(CASE WHEN g.slot = 5 THEN rp.s[2] END), 0)::BIGINT AS h5_rel_product_2,
       coalesce(max(CASE WHEN g.slot = 5 THEN rp.s[3] END), 0)::BIGINT AS h5_rel_product_3,
       coalesce(max(CASE WHEN g.slot = 5 THEN ld.d END), 0)::BIGINT AS h5_depot,
       coalesce(max(CASE WHEN g.slot = 5 THEN rd.s[1] END), 0)::BIGINT AS h5_rel_depot_1,
       coalesce(max(pp.pop), 0)::BIGINT AS product_popularity,
       coalesce(max(pd.pop), 0)::BIGINT AS depot_popularity,
       max(t.demand)::BIGINT AS demand
FROM t
JOIN g ON g.k = t.line_id
LEFT JOIN lp ON lp.k = g.k AND lp.slot = g.slot
LEFT JOIN rp ON rp.k = g.k AND rp.slot = g.slot
LEFT JOIN ld ON ld.k = g.k AND ld.slot = g.slot
LEFT JOIN rd ON rd.k = g.k AND rd.slot = g.slot
LEFT JOIN pp ON pp.item = t.product_id
LEFT JOIN pd ON pd.item = t.depot_id
GROUP BY t.line_id
