-- Calendar parts and 24 hourly lags per zone.
WITH d AS (SELECT DISTINCT * FROM demand),
h AS (SELECT zone_id, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) * 3600000000) AS hts, ts, num_orders FROM d),
agg AS (SELECT zone_id, hts AS ts, coalesce(sum(num_orders), 0) AS num_orders, count(DISTINCT ts) AS intervals FROM h GROUP BY 1, 2),
grid AS (SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM agg GROUP BY zone_id),
hourly AS (SELECT g.zone_id, g.ts, CAST(coalesce(a.num_orders, 0) AS BIGINT) AS num_orders,
                  CAST(coalesce(a.intervals, 0) AS BIGINT) AS intervals
           FROM grid g LEFT JOIN agg a USING (zone_id, ts))
SELECT zone_id, ts, num_orders, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, lag(num_orders, 1) OVER w AS lag_1, lag(num_orders, 2) OVER w AS lag_2, lag(num_orders, 3) OVER w AS lag_3, lag(num_orders, 4) OVER w AS lag_4, lag(num_orders, 5) OVER w AS lag_5, lag(num_orders, 6) OVER w AS lag_6, lag(num_orders, 7) OVER w AS lag_7, lag(num_orders, 8) OVER w AS lag_8, lag(num_orders, 9) OVER w AS lag_9, lag(num_orders, 10) OVER w AS lag_10, lag(num_orders, 11) OVER w AS lag_11, lag(num_orders, 12) OVER w AS lag_12, lag(num_orders, 13) OVER w AS lag_13, lag(num_orders, 14) OVER w AS lag_14, lag(num_orders, 15) OVER w AS lag_15, lag(num_orders, 16) OVER w AS lag_16, lag(num_orders, 17) OVER w AS lag_17, lag(num_orders, 18) OVER w AS lag_18, lag(num_orders, 19) OVER w AS lag_19, lag(num_orders, 20) OVER w AS lag_20, lag(num_orders, 21) OVER w AS lag_21, lag(num_orders, 22) OVER w AS lag_22, lag(num_orders, 23) OVER w AS lag_23, lag(num_orders, 24) OVER w AS lag_24,
       CAST(lag(num_orders, 1) OVER w AS DOUBLE) AS rolling_mean
FROM hourly WINDOW w AS (PARTITION BY zone_id ORDER BY ts)
