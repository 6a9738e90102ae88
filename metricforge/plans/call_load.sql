-- Calls and talks in progress per half hour: each moment at which one begins, and each start of a half hour, is counted anew.
WITH valid AS (
  SELECT call_id, verb, CAST(round(time_id * 1000000) AS BIGINT) AS t
  FROM call_events WHERE call_id IS NOT NULL AND NOT regexp_matches(call_id, '[a-zA-Z]')
),
calls AS (
  SELECT min(t) AS b, max(t) AS e, min(t) FILTER (WHERE verb = 'CONNECT') AS tb,
         min(t) FILTER (WHERE verb IN ('COMPLETECALLER', 'COMPLETEAGENT')) AS te
  FROM valid GROUP BY call_id
),
spans AS (
  SELECT 'c' AS kind, b, e FROM calls WHERE b < e
  UNION ALL SELECT 't', tb, te FROM calls WHERE tb < te
),
halves AS (
  SELECT unnest(range(min(t) // 1800000000, max(t) // 1800000000 + 1)) * 1800000000 AS s FROM valid
),
moments AS (
  SELECT DISTINCT kind, b AS t FROM spans
  UNION SELECT kind, s FROM halves, (VALUES ('c'), ('t')) k(kind)
),
levels AS (
  SELECT m.kind, m.t, count(p.b) AS n
  FROM moments m LEFT JOIN spans p ON p.kind = m.kind AND p.b <= m.t AND p.e > m.t GROUP BY m.kind, m.t
),
peaks AS (
  SELECT kind, t // 1800000000 * 1800000000 AS s, max(n) AS peak FROM levels GROUP BY ALL
),
means AS (
  SELECT h.s, p.kind, sum(least(p.e, h.s + 1800000000) - greatest(p.b, h.s)) / 1800000000 AS mean
  FROM halves h JOIN spans p ON p.b < h.s + 1800000000 AND p.e > h.s GROUP BY ALL
)
SELECT make_timestamp(h.s) AS start, c.peak AS peak_calls, coalesce(cm.mean, 0.0) AS mean_calls,
       k.peak AS peak_talks, coalesce(tm.mean, 0.0) AS mean_talks
FROM halves h
JOIN peaks c ON c.s = h.s AND c.kind = 'c' JOIN peaks k ON k.s = h.s AND k.kind = 't'
LEFT JOIN means cm ON cm.s = h.s AND cm.kind = 'c' LEFT JOIN means tm ON tm.s = h.s AND tm.kind = 't'
