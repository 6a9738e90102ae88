-- Equal-width histogram of user CTR per experiment group on shared edges.
WITH f AS (SELECT DISTINCT * FROM feed_actions),
u AS (SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views FROM f GROUP BY 1, 2),
c AS (SELECT exp_group, CASE WHEN views <> 0 THEN likes / views END AS v FROM u),
rng AS (SELECT min(v) AS lo, max(v) AS hi FROM c),
src AS (SELECT c.exp_group, c.v, r.lo, r.hi, 20 AS n FROM c, rng r WHERE c.v IS NOT NULL),
b0 AS (
  SELECT exp_group, v, lo, hi, n, hi - lo AS w,
         least(greatest(CAST(floor((v - lo) * (n / (hi - lo))) AS INTEGER), 0), n - 1) AS i0
  FROM src WHERE hi > lo
),
b1 AS (SELECT *, CASE WHEN i0 > 0 AND v < i0 * (w / n) + lo THEN i0 - 1 ELSE i0 END AS i1 FROM b0),
b2 AS (SELECT *, CASE WHEN i1 < n - 1 AND v >= (CASE WHEN i1 + 1 = n THEN hi ELSE (i1 + 1) * (w / n) + lo END)
                      THEN i1 + 1 ELSE i1 END AS bin FROM b1),
binned AS (SELECT exp_group, bin FROM b2 UNION ALL SELECT exp_group, 0 AS bin FROM src WHERE hi = lo),
cnt AS (SELECT exp_group, bin, count(*) AS users FROM binned GROUP BY 1, 2),
grid AS (SELECT DISTINCT exp_group FROM c),
g AS (SELECT grid.exp_group, r.lo, r.hi, unnest(range(20)) AS bin FROM grid, rng r)
SELECT g.exp_group, CAST(g.bin AS INTEGER) AS bin, g.bin * ((g.hi - g.lo) / 20) + g.lo AS lo,
       CASE WHEN g.bin = 19 THEN g.hi ELSE (g.bin + 1) * ((g.hi - g.lo) / 20) + g.lo END AS hi,
       CAST(coalesce(cnt.users, 0) AS BIGINT) AS users
FROM g LEFT JOIN cnt USING (exp_group, bin)
