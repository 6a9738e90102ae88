-- Holds and mean hold seconds on gap-free day, 3-hour and half-hour grids.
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
h AS (
  SELECT *, lag(verb) OVER (PARTITION BY call_id ORDER BY ts, row_id) AS pv,
            lag(ts) OVER (PARTITION BY call_id ORDER BY ts, row_id) AS pts
  FROM clean WHERE verb IN ('CALLERONHOLD', 'CALLEROFFHOLD')
),
holds AS (SELECT ts, trunc((epoch_us(ts) - epoch_us(pts)) / 1000000.0) AS secs FROM h
          WHERE verb = 'CALLEROFFHOLD' AND pv = 'CALLERONHOLD'),
ev AS (SELECT * FROM (VALUES ('1d', 86400), ('3h', 10800), ('30min', 1800)) e(every, s)),
b AS (SELECT every, s, make_timestamp(CAST(floor(epoch_us(ts) / (s * 1000000.0)) AS BIGINT) * s * 1000000) AS start, secs
      FROM holds, ev),
agg AS (SELECT every, start, count(*) AS holds, avg(secs) AS mean_hold_seconds FROM b GROUP BY every, start),
grid AS (SELECT every, unnest(generate_series(min(start), max(start), to_seconds(any_value(s)))) AS start FROM b GROUP BY every)
SELECT g.every, g.start, CAST(coalesce(a.holds, 0) AS BIGINT) AS holds, a.mean_hold_seconds
FROM grid g LEFT JOIN agg a USING (every, start)
