-- Frequency and share of each invalid call id.
SELECT call_id, CAST(count(*) AS BIGINT) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM call_events) AS pct
FROM call_events
WHERE call_id IS NULL OR regexp_matches(call_id, '[a-zA-Z]')
GROUP BY call_id
