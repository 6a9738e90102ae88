-- Seven-day messenger digest with new app users over a 30-day lookback.
WITH m AS (SELECT DISTINCT * FROM message_actions),
p AS (SELECT max(CAST(timezone('UTC', "time") AS DATE)) + 1 AS as_of FROM message_actions),
g AS (SELECT CAST(p.as_of - 7 + CAST(t.i AS INTEGER) AS DATE) AS date FROM p, range(7) t(i)),
daily AS (SELECT CAST(timezone('UTC', "time") AS DATE) AS date, count(DISTINCT user_id) AS senders, count(*) AS messages
          FROM m GROUP BY 1),
act AS (
  SELECT user_id, CAST(timezone('UTC', "time") AS DATE) AS d FROM feed_actions
  UNION ALL SELECT user_id, CAST(timezone('UTC', "time") AS DATE) FROM message_actions
),
firsts AS (SELECT user_id, min(d) AS first_date FROM act, p WHERE d >= p.as_of - 30 AND d < p.as_of GROUP BY user_id),
new AS (SELECT first_date AS date, count(*) AS new_users FROM firsts GROUP BY 1)
SELECT g.date, CAST(coalesce(senders, 0) AS BIGINT) AS senders, CAST(coalesce(messages, 0) AS BIGINT) AS messages,
       CASE WHEN coalesce(senders, 0) <> 0 THEN messages / senders END AS per_sender,
       CAST(coalesce(new_users, 0) AS BIGINT) AS new_users
FROM g LEFT JOIN daily USING (date) LEFT JOIN new USING (date)
