-- New app users by first active date and the product used on it.
WITH act AS (
  SELECT user_id, CAST(timezone('UTC', "time") AS DATE) AS d, true AS is_feed FROM feed_actions
  UNION ALL SELECT user_id, CAST(timezone('UTC', "time") AS DATE), false FROM message_actions
),
firsts AS (SELECT user_id, min(d) AS first_date FROM act GROUP BY 1),
flags AS (
  SELECT f.user_id, f.first_date, bool_or(a.is_feed) AS via_feed, bool_or(NOT a.is_feed) AS via_messenger
  FROM firsts f JOIN act a ON a.user_id = f.user_id AND a.d = f.first_date GROUP BY 1, 2
)
SELECT first_date AS date, CAST(count(*) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE via_feed) AS BIGINT) AS via_feed,
       CAST(count(*) FILTER (WHERE via_messenger) AS BIGINT) AS via_messenger
FROM flags GROUP BY 1
