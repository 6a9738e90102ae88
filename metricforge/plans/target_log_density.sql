-- Gaussian kernel density of the log of each sensor target.
WITH vals AS (SELECT * FROM (SELECT 'target1' AS target, CASE WHEN target1 > 0 AND NOT isinf(target1) AND NOT isnan(target1) THEN ln(target1) END AS v FROM tag_readings
  UNION ALL SELECT 'target2' AS target, CASE WHEN target2 > 0 AND NOT isinf(target2) AND NOT isnan(target2) THEN ln(target2) END AS v FROM tag_readings
  UNION ALL SELECT 'target3' AS target, CASE WHEN target3 > 0 AND NOT isinf(target3) AND NOT isnan(target3) THEN ln(target3) END AS v FROM tag_readings
  UNION ALL SELECT 'target4' AS target, CASE WHEN target4 > 0 AND NOT isinf(target4) AND NOT isnan(target4) THEN ln(target4) END AS v FROM tag_readings) WHERE v IS NOT NULL),
rng AS (SELECT target, min(v) AS lo, max(v) AS hi FROM vals GROUP BY target),
st AS (SELECT target, count(v) AS n, stddev_samp(v) AS s FROM vals GROUP BY target),
par AS (SELECT st.*, rng.lo, rng.hi, CASE WHEN n >= 2 AND s > 0 THEN s * pow(n, -0.2) END AS h FROM st JOIN rng USING (target)),
grid AS (SELECT *, unnest(range(100)) AS point FROM par),
g2 AS (SELECT *, CASE WHEN point = 99 THEN hi ELSE point * ((hi - lo) / 99) + lo END AS x FROM grid),
k AS (SELECT g2.target, g2.point, sum(exp(-0.5 * ((g2.x - vals.v) / g2.h) * ((g2.x - vals.v) / g2.h))) AS ks
      FROM g2 JOIN vals ON vals.target = g2.target WHERE g2.h IS NOT NULL GROUP BY g2.target, g2.point)
SELECT g2.target, CAST(g2.point AS INTEGER) AS point, g2.x,
       CASE WHEN g2.h IS NOT NULL THEN coalesce(k.ks, 0) / (g2.n * g2.h * sqrt(2 * pi())) END AS density
FROM g2 LEFT JOIN k USING (target, point)
