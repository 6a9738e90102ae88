-- Calls started and clean events on gap-free day, 3-hour and half-hour grids.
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
ev AS (SELECT * FROM (VALUES ('1d', 86400), ('3h', 10800), ('30min', 1800)) e(every, s)),
fl AS (SELECT every, s, make_timestamp(CAST(floor(epoch_us(ts) / (s * 1000000.0)) AS BIGINT) * s * 1000000) AS start
       FROM clean, ev),
cs AS (SELECT every, make_timestamp(CAST(floor(epoch_us(st) / (s * 1000000.0)) AS BIGINT) * s * 1000000) AS start,
              count(*) AS calls FROM starts, ev GROUP BY 1, 2),
es AS (SELECT every, start, count(*) AS events FROM fl GROUP BY 1, 2),
grid AS (SELECT every, unnest(generate_series(min(start), max(start), to_seconds(any_value(s)))) AS start FROM fl GROUP BY every)
SELECT g.every, g.start, CAST(coalesce(c.calls, 0) AS BIGINT) AS calls, CAST(coalesce(e.events, 0) AS BIGINT) AS events
FROM grid g LEFT JOIN cs c USING (every, start) LEFT JOIN es e USING (every, start)
