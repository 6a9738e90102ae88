-- Trailing inter-quartile band (a = 3, n = 6) and anomaly flag of six bucket metrics.
WITH f AS (SELECT DISTINCT * FROM feed_actions),
m AS (SELECT DISTINCT * FROM message_actions),
r AS (
  SELECT make_timestamp(CAST(floor(epoch_us("time") / 900000000.0) AS BIGINT) * 900000000) AS ts, user_id, action,
         true AS is_feed FROM f
  UNION ALL
  SELECT make_timestamp(CAST(floor(epoch_us("time") / 900000000.0) AS BIGINT) * 900000000), user_id, NULL, false FROM m
),
agg AS (
  SELECT ts, count(DISTINCT user_id) FILTER (WHERE is_feed) AS feed_users,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
         count(DISTINCT user_id) FILTER (WHERE NOT is_feed) AS messenger_users, count(*) FILTER (WHERE NOT is_feed) AS messages
  FROM r GROUP BY ts
),
grid AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM agg),
b AS (
  SELECT g.ts, CAST(coalesce(feed_users, 0) AS DOUBLE) AS feed_users, CAST(coalesce(likes, 0) AS DOUBLE) AS likes,
         CAST(coalesce(views, 0) AS DOUBLE) AS views,
         CASE WHEN coalesce(views, 0) <> 0 THEN 100.0 * likes / views END AS ctr,
         CAST(coalesce(messenger_users, 0) AS DOUBLE) AS messenger_users, CAST(coalesce(messages, 0) AS DOUBLE) AS messages
  FROM grid g LEFT JOIN agg USING (ts)
),
s AS (UNPIVOT b ON feed_users, likes, views, ctr, messenger_users, messages INTO NAME metric VALUE value),
full_s AS (
  SELECT g.ts, mm.metric, s.value FROM grid g
  CROSS JOIN (VALUES ('feed_users'), ('likes'), ('views'), ('ctr'), ('messenger_users'), ('messages')) mm(metric)
  LEFT JOIN s ON s.ts = g.ts AND s.metric = mm.metric
),
q AS (
  SELECT metric, ts, value,
         CASE WHEN count(value) OVER w6 = 6 THEN quantile_cont(value, 0.25) OVER w6 END AS q25,
         CASE WHEN count(value) OVER w6 = 6 THEN quantile_cont(value, 0.75) OVER w6 END AS q75
  FROM full_s
  WINDOW w6 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
),
bb AS (SELECT *, q75 + 3 * (q75 - q25) AS up, q25 - 3 * (q75 - q25) AS lo FROM q),
t AS (
  SELECT metric, ts, value, q25, q75,
         CASE WHEN count(up) OVER w = 6 THEN avg(up) OVER w END AS top,
         CASE WHEN count(lo) OVER w = 6 THEN avg(lo) OVER w END AS bottom
  FROM bb WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT metric, ts, value, q25, q75, top, bottom, coalesce(value > top OR value < bottom, false) AS flagged FROM t
