-- Feed and messenger metrics per 15-minute bucket on a gap-free grid.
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
grid AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM agg)
SELECT g.ts, CAST(g.ts AS DATE) AS date, strftime(g.ts, '%H:%M') AS hm,
       CAST(coalesce(feed_users, 0) AS BIGINT) AS feed_users, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(views, 0) AS BIGINT) AS views,
       CASE WHEN coalesce(views, 0) <> 0 THEN 100.0 * likes / views END AS ctr,
       CAST(coalesce(messenger_users, 0) AS BIGINT) AS messenger_users, CAST(coalesce(messages, 0) AS BIGINT) AS messages
FROM grid g LEFT JOIN agg USING (ts)
