-- Calls by starting hour, weekday and date, zeros included.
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
starts AS (SELECT call_id, min(ts) AS st FROM clean GROUP BY call_id),
parts AS (
  SELECT 'hour' AS part, CAST(hour(st) AS VARCHAR) AS value FROM starts
  UNION ALL SELECT 'weekday', dayname(st) FROM starts
  UNION ALL SELECT 'date', strftime(st, '%Y-%m-%d') FROM starts
),
counts AS (SELECT part, value, count(*) AS calls FROM parts GROUP BY part, value),
grid AS (
  SELECT 'hour' AS part, CAST(h AS VARCHAR) AS value FROM range(24) t(h)
  UNION ALL SELECT 'weekday', d FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'),
                                             ('Saturday'), ('Sunday')) w(d)
  UNION ALL SELECT 'date', strftime(d, '%Y-%m-%d')
  FROM (SELECT unnest(generate_series(min(CAST(st AS DATE)), max(CAST(st AS DATE)), INTERVAL 1 DAY)) AS d FROM starts)
)
SELECT g.part, g.value, CAST(coalesce(c.calls, 0) AS BIGINT) AS calls FROM grid g LEFT JOIN counts c USING (part, value)
