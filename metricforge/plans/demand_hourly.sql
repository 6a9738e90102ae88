-- Gap-free hourly ride orders per zone.
WITH d AS (SELECT DISTINCT * FROM demand),
h AS (SELECT zone_id, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) * 3600000000) AS hts, ts, num_orders FROM d),
agg AS (SELECT zone_id, hts AS ts, coalesce(sum(num_orders), 0) AS num_orders, count(DISTINCT ts) AS intervals FROM h GROUP BY 1, 2),
grid AS (SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM agg GROUP BY zone_id),
hourly AS (SELECT g.zone_id, g.ts, CAST(coalesce(a.num_orders, 0) AS BIGINT) AS num_orders,
                  CAST(coalesce(a.intervals, 0) AS BIGINT) AS intervals
           FROM grid g LEFT JOIN agg a USING (zone_id, ts))
SELECT * FROM hourly
