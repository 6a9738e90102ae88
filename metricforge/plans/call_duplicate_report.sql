-- Groups of raw rows equal in every column but row_id, occurring more than once.
SELECT min(row_id) AS first_row_id, call_id, time_id, agent, verb, data, call_duration, queue_duration,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(*) - 1 AS BIGINT) AS surplus
FROM call_events
GROUP BY call_id, time_id, agent, verb, data, call_duration, queue_duration
HAVING count(*) > 1
