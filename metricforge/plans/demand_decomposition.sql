-- Additive decomposition with a centred 2x24 moving-average trend and daily seasonality.
WITH d AS (SELECT DISTINCT * FROM demand),
h AS (SELECT zone_id, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) * 3600000000) AS hts, ts, num_orders FROM d),
agg AS (SELECT zone_id, hts AS ts, coalesce(sum(num_orders), 0) AS num_orders, count(DISTINCT ts) AS intervals FROM h GROUP BY 1, 2),
grid AS (SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM agg GROUP BY zone_id),
hourly AS (SELECT g.zone_id, g.ts, CAST(coalesce(a.num_orders, 0) AS BIGINT) AS num_orders,
                  CAST(coalesce(a.intervals, 0) AS BIGINT) AS intervals
           FROM grid g LEFT JOIN agg a USING (zone_id, ts)),
x AS (SELECT zone_id, ts, CAST(num_orders AS DOUBLE) AS observed,
             CAST((row_number() OVER (PARTITION BY zone_id ORDER BY ts) - 1) % 24 AS INTEGER) AS phase,
             CASE WHEN count(num_orders) OVER (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) = 25
                  THEN (sum(num_orders) OVER (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
                        - 0.5 * lag(num_orders, 12) OVER (PARTITION BY zone_id ORDER BY ts)
                        - 0.5 * lead(num_orders, 12) OVER (PARTITION BY zone_id ORDER BY ts)) / 24 END AS trend
      FROM hourly),
pm AS (SELECT zone_id, phase, avg(observed - trend) AS m FROM x WHERE trend IS NOT NULL GROUP BY 1, 2),
ce AS (SELECT zone_id, avg(m) AS c FROM pm GROUP BY 1)
SELECT x.zone_id, x.ts, x.observed, x.trend, pm.m - ce.c AS seasonal, x.observed - x.trend - (pm.m - ce.c) AS resid
FROM x LEFT JOIN pm USING (zone_id, phase) LEFT JOIN ce USING (zone_id)
