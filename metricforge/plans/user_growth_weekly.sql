WITH acts AS (
  SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS w
  FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
),
weeks AS (SELECT unnest(generate_series(min(w), max(w), INTERVAL 7 DAY))::DATE AS week_start FROM acts),
seen AS (SELECT user_id, w, lag(w) OVER (PARTITION BY user_id ORDER BY w) AS before FROM acts),
counts AS (
  SELECT w, count(*) AS active, count(*) FILTER (WHERE before IS NULL) AS fresh,
         count(*) FILTER (WHERE before = w - 7) AS retained, count(*) FILTER (WHERE before < w - 7) AS back
  FROM seen GROUP BY w
),
gone AS (
  SELECT a.w + 7 AS w, count(*) AS lost FROM acts a LEFT JOIN acts b ON b.user_id = a.user_id AND b.w = a.w + 7
  WHERE b.user_id IS NULL GROUP BY a.w
)
SELECT week_start, coalesce(active, 0) AS active_users, coalesce(fresh, 0) AS new_users, coalesce(retained, 0) AS retained,
       coalesce(back, 0) AS returning, coalesce(lost, 0) AS lost
FROM weeks LEFT JOIN counts ON counts.w = week_start LEFT JOIN gone ON gone.w = week_start
