-- Seconds from on-hold to the following off-hold within a call.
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
)
SELECT row_id, call_id, ts, agent, CAST(trunc((epoch_us(ts) - epoch_us(pts)) / 1000000.0) AS BIGINT) AS hold_seconds
FROM h WHERE verb = 'CALLEROFFHOLD' AND pv = 'CALLERONHOLD'
