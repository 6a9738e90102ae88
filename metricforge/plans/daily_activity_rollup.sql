-- Daily activity per demographic slice; attributes are each user's most frequent known values.
WITH f AS (SELECT DISTINCT * FROM feed_actions),
m AS (SELECT DISTINCT * FROM message_actions),
fu AS (SELECT CAST(timezone('UTC', "time") AS DATE) AS d, user_id,
              count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
       FROM f GROUP BY 1, 2),
su AS (SELECT CAST(timezone('UTC', "time") AS DATE) AS d, user_id, count(*) AS ms, count(DISTINCT reciever_id) AS us
       FROM m GROUP BY 1, 2),
ru AS (SELECT CAST(timezone('UTC', "time") AS DATE) AS d, reciever_id AS user_id, count(*) AS mr,
              count(DISTINCT user_id) AS ur
       FROM m GROUP BY 1, 2),
keys AS (SELECT d, user_id FROM fu UNION SELECT d, user_id FROM su UNION SELECT d, user_id FROM ru),
pu AS (
  SELECT k.d, k.user_id, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views, coalesce(ms, 0) AS ms,
         coalesce(mr, 0) AS mr, coalesce(us, 0) AS us, coalesce(ur, 0) AS ur
  FROM keys k LEFT JOIN fu USING (d, user_id) LEFT JOIN su USING (d, user_id) LEFT JOIN ru USING (d, user_id)
),
own AS (SELECT user_id, gender, age, os FROM f UNION ALL SELECT user_id, gender, age, os FROM m),
g AS (SELECT user_id, arg_min(gender, (-c, gender)) AS v FROM (
        SELECT user_id, gender, count(*) AS c FROM own WHERE gender IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
o AS (SELECT user_id, arg_min(os, (-c, os)) AS v FROM (
        SELECT user_id, os, count(*) AS c FROM own WHERE os IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
a AS (SELECT user_id, arg_min(age, (-c, age)) AS v FROM (
        SELECT user_id, age, count(*) AS c FROM own WHERE age IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
lab AS (
  SELECT user_id, CASE WHEN v = 1 THEN 'gender: male' ELSE 'gender: female' END AS metric FROM g
  UNION ALL SELECT user_id, 'os: ' || v FROM o
  UNION ALL SELECT user_id, 'age:' || CASE WHEN v < 10 THEN '-10' WHEN v < 20 THEN '10-19' WHEN v < 30 THEN '20-29'
                                           WHEN v < 40 THEN '30-39' WHEN v < 50 THEN '40-49' WHEN v < 60 THEN '50-59'
                                           ELSE '60+' END FROM a
)
SELECT d AS event_date, metric, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(ms) AS BIGINT) AS messages_sent,
       CAST(sum(mr) AS BIGINT) AS messages_received, CAST(sum(us) AS BIGINT) AS users_sent,
       CAST(sum(ur) AS BIGINT) AS users_received
FROM pu JOIN lab USING (user_id)
GROUP BY d, metric
