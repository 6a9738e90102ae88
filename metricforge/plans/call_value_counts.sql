-- Frequencies of operators and event types in the raw log.
WITH t AS (
  SELECT 'agent' AS column_name, CAST(agent AS VARCHAR) AS value FROM call_events WHERE agent IS NOT NULL
  UNION ALL SELECT 'verb', verb FROM call_events WHERE verb IS NOT NULL
),
c AS (SELECT column_name, value, count(*) AS rows FROM t GROUP BY 1, 2)
SELECT column_name, value, CAST(rows AS BIGINT) AS rows, 100.0 * rows / sum(rows) OVER (PARTITION BY column_name) AS pct FROM c
