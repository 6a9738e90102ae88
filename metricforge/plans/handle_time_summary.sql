-- Summary of the daily mean talk time.
WITH valid AS (
  SELECT * FROM call_events WHERE call_id IS NOT NULL AND NOT regexp_matches(call_id, '[a-zA-Z]')
),
clean AS (
  SELECT min(row_id) AS row_id, call_id,
         make_timestamp(CAST(round(time_id * 1000000) AS BIGINT)) AS ts,
         agent, verb, data, call_duration, queue_duration
  FROM valid
  GROUP BY call_id, time_id, agent, verb, data, call_duration, queue_duration
),
daily AS (SELECT CAST(ts AS DATE) AS date, avg(call_duration) AS m FROM clean WHERE call_duration IS NOT NULL GROUP BY 1)
SELECT CAST(count(m) AS BIGINT) AS days, avg(m) AS mean, stddev_samp(m) AS std, min(m) AS min,
       quantile_cont(m, 0.25) AS q25, quantile_cont(m, 0.5) AS median, quantile_cont(m, 0.75) AS q75, max(m) AS max
FROM daily
