-- Seven-day feed digest for the seven days before the day after the latest date.
WITH f AS (SELECT DISTINCT * FROM feed_actions),
d AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us("time") // 86400000000 AS INTEGER) AS date, user_id, action FROM f
),
p AS (SELECT max(date) + 1 AS as_of FROM d),
g AS (SELECT CAST(p.as_of - 7 + CAST(t.i AS INTEGER) AS DATE) AS date FROM p, range(7) t(i)),
c AS (
  SELECT date, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM d GROUP BY date
)
SELECT g.date,
       CAST(coalesce(c.dau, 0) AS BIGINT) AS dau,
       CAST(coalesce(c.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(c.views, 0) AS BIGINT) AS views,
       CASE WHEN coalesce(c.views, 0) <> 0 THEN 100.0 * c.likes / c.views END AS ctr
FROM g LEFT JOIN c USING (date)
