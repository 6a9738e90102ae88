WITH events AS (SELECT DISTINCT * FROM feed_actions),
posts AS (
  SELECT post_id, min(time) AS first_seen,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers,
         count(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers
  FROM events GROUP BY post_id
),
ranked AS (
  SELECT post_id, time, row_number() OVER (PARTITION BY post_id ORDER BY time) AS k FROM events WHERE action = 'like'
)
SELECT p.post_id, first_seen, views, likes, viewers, likers,
       CASE WHEN views > 0 THEN 100.0 * likes / views END AS ctr,
       (epoch_us(r.time) - epoch_us(first_seen)) / 3600000000.0 AS half_likes_hours
FROM posts p LEFT JOIN ranked r ON r.post_id = p.post_id AND r.k = (p.likes + 1) // 2
