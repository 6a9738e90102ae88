-- Equal-width histograms of five cleaned listing columns, empty bins included.
WITH r AS (SELECT *, strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S') AS first_day FROM listings),
s1 AS (
  SELECT listing_id, last_price, CAST(trunc(total_area) AS BIGINT) AS total_area, first_day, rooms, ceiling_height,
         CAST(trunc(floors_total) AS BIGINT) AS floors_total, living_area, floor, kitchen_area,
         CAST(trunc(coalesce(balcony, 0)) AS BIGINT) AS balcony, locality_name, cityCenters_nearest,
         CAST(trunc(coalesce(days_exposition, 0)) AS BIGINT) AS days_exposition
  FROM r WHERE floors_total IS NOT NULL
),
s2 AS (SELECT * REPLACE (coalesce(living_area, avg(living_area) OVER (PARTITION BY total_area)) AS living_area) FROM s1),
s3 AS (SELECT * REPLACE (coalesce(living_area, CASE WHEN rooms IS NOT NULL THEN avg(living_area) OVER (PARTITION BY rooms) END) AS living_area) FROM s2),
s4 AS (SELECT * REPLACE (coalesce(kitchen_area, avg(kitchen_area) OVER (PARTITION BY total_area)) AS kitchen_area) FROM s3),
s5 AS (SELECT * REPLACE (coalesce(kitchen_area, CASE WHEN living_area IS NOT NULL THEN avg(kitchen_area) OVER (PARTITION BY living_area) END) AS kitchen_area) FROM s4),
s6 AS (SELECT * REPLACE (coalesce(ceiling_height, (SELECT quantile_cont(ceiling_height, 0.5) FROM s5)) AS ceiling_height) FROM s5),
clean AS (
  SELECT listing_id, last_price, total_area, first_day, rooms, ceiling_height, floors_total, living_area, floor,
         kitchen_area, balcony,
         regexp_replace(replace(locality_name, 'ë', 'e'), '^(urban settlement |settlement |village )', '') AS locality_name,
         cityCenters_nearest, days_exposition,
         CASE WHEN total_area <> 0 THEN CAST(trunc(last_price / total_area) AS BIGINT) END AS price_per_meter,
         CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_type,
         CAST(year(first_day) AS INTEGER) AS year, CAST(month(first_day) AS INTEGER) AS month,
         CAST(isodow(first_day) - 1 AS INTEGER) AS weekday,
         CASE WHEN total_area <> 0 THEN living_area / total_area END AS living_ratio,
         CASE WHEN total_area <> 0 THEN kitchen_area / total_area END AS kitchen_ratio
  FROM s6 WHERE ceiling_height BETWEEN 2.5 AND 3.7
),
spec AS (SELECT * FROM (VALUES ('total_area', 100), ('price_per_meter', 100), ('rooms', 30), ('ceiling_height', 30), ('days_exposition', 50)) t(column_name, n)),
vals AS (SELECT * FROM (SELECT 'total_area' AS column_name, CAST(total_area AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'price_per_meter' AS column_name, CAST(price_per_meter AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'rooms' AS column_name, CAST(rooms AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'ceiling_height' AS column_name, CAST(ceiling_height AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'days_exposition' AS column_name, CAST(days_exposition AS DOUBLE) AS v FROM clean) WHERE v IS NOT NULL),
rng AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM vals GROUP BY 1),
src AS (SELECT v.column_name, v.v, r.lo, r.hi, s.n FROM vals v JOIN rng r USING (column_name) JOIN spec s USING (column_name)),
b0 AS (
  SELECT column_name, v, lo, hi, n, hi - lo AS w,
         least(greatest(CAST(floor((v - lo) * (n / (hi - lo))) AS INTEGER), 0), n - 1) AS i0
  FROM src WHERE hi > lo
),
b1 AS (SELECT *, CASE WHEN i0 > 0 AND v < i0 * (w / n) + lo THEN i0 - 1 ELSE i0 END AS i1 FROM b0),
b2 AS (SELECT *, CASE WHEN i1 < n - 1 AND v >= (CASE WHEN i1 + 1 = n THEN hi ELSE (i1 + 1) * (w / n) + lo END)
                      THEN i1 + 1 ELSE i1 END AS bin FROM b1),
binned AS (SELECT column_name, bin FROM b2 UNION ALL SELECT column_name, 0 AS bin FROM src WHERE hi = lo),
cnt AS (SELECT column_name, bin, count(*) AS rows FROM binned GROUP BY 1, 2),
grid AS (SELECT s.column_name, s.n, r.lo, r.hi, unnest(range(s.n)) AS bin FROM spec s JOIN rng r USING (column_name))
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.bin * ((g.hi - g.lo) / g.n) + g.lo AS lo,
       CASE WHEN g.bin = g.n - 1 THEN g.hi ELSE (g.bin + 1) * ((g.hi - g.lo) / g.n) + g.lo END AS hi,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN cnt c USING (column_name, bin)
