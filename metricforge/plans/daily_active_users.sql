-- Exact daily feed users and messenger senders over the whole history.
WITH act AS (
  SELECT CAST(timezone('UTC', "time") AS DATE) AS date, user_id, 'feed' AS product FROM feed_actions
  UNION ALL SELECT CAST(timezone('UTC', "time") AS DATE), user_id, 'messenger' FROM message_actions
),
c AS (SELECT date, product, count(DISTINCT user_id) AS users FROM act GROUP BY 1, 2),
grid AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM act)
SELECT g.date, p.product, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM grid g CROSS JOIN (VALUES ('feed'), ('messenger')) p(product) LEFT JOIN c USING (date, product)
