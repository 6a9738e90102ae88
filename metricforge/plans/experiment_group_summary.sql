-- Per experiment group: users, totals, ratio CTR, mean and median user CTR.
WITH f AS (SELECT DISTINCT * FROM feed_actions),
u AS (SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
      FROM f GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN views <> 0 THEN likes / views END AS ctr FROM u)
SELECT exp_group, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(views) AS BIGINT) AS views, CASE WHEN sum(views) <> 0 THEN sum(likes) / sum(views) END AS ratio_ctr,
       avg(ctr) AS mean_ctr, quantile_cont(ctr, 0.5) AS median_ctr
FROM c GROUP BY exp_group
