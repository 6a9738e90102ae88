-- Mean talk time of completed calls per date of the clean log.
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
grid AS (SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date FROM clean),
done AS (SELECT CAST(ts AS DATE) AS date, count(*) AS completed, avg(call_duration) AS mean_duration
         FROM clean WHERE call_duration IS NOT NULL GROUP BY 1)
SELECT g.date, CAST(coalesce(d.completed, 0) AS BIGINT) AS completed, d.mean_duration FROM grid g LEFT JOIN done d USING (date)
