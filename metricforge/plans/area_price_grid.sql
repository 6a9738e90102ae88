-- Joint 20 x 20 equal-width bin counts of price per square metre against rooms and distance.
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
pairs AS (
  SELECT 'rooms' AS x, 'price_per_meter' AS y, CAST(rooms AS DOUBLE) AS xv, CAST(price_per_meter AS DOUBLE) AS yv
  FROM clean WHERE rooms > 0 AND rooms <= 5
  UNION ALL SELECT 'cityCenters_nearest', 'price_per_meter', cityCenters_nearest, price_per_meter FROM clean
),
known AS (SELECT * FROM pairs WHERE xv IS NOT NULL AND yv IS NOT NULL),
rng AS (SELECT x, y, min(xv) AS xlo, max(xv) AS xhi, min(yv) AS ylo, max(yv) AS yhi FROM known GROUP BY 1, 2),
rows_ AS (SELECT row_number() OVER () AS rid, b.*, r.xlo, r.xhi, r.ylo, r.yhi FROM known b JOIN rng r USING (x, y)),
xs AS (SELECT rid, x, y, xv AS v, xlo AS lo, xhi AS hi, 20 AS n FROM rows_),
b0 AS (
  SELECT rid, x, y, v, lo, hi, n, hi - lo AS w,
         least(greatest(CAST(floor((v - lo) * (n / (hi - lo))) AS INTEGER), 0), n - 1) AS i0
  FROM xs WHERE hi > lo
),
b1 AS (SELECT *, CASE WHEN i0 > 0 AND v < i0 * (w / n) + lo THEN i0 - 1 ELSE i0 END AS i1 FROM b0),
b2 AS (SELECT *, CASE WHEN i1 < n - 1 AND v >= (CASE WHEN i1 + 1 = n THEN hi ELSE (i1 + 1) * (w / n) + lo END)
                      THEN i1 + 1 ELSE i1 END AS bin FROM b1),
binned AS (SELECT rid, x, y, bin FROM b2 UNION ALL SELECT rid, x, y, 0 AS bin FROM xs WHERE hi = lo),
xb AS (SELECT rid, bin AS x_bin FROM binned),
ys AS (SELECT rid, x, y, yv AS v, ylo AS lo, yhi AS hi, 20 AS n FROM rows_),
c0 AS (
  SELECT rid, x, y, v, lo, hi, n, hi - lo AS w,
         least(greatest(CAST(floor((v - lo) * (n / (hi - lo))) AS INTEGER), 0), n - 1) AS i0
  FROM ys WHERE hi > lo
),
c1 AS (SELECT *, CASE WHEN i0 > 0 AND v < i0 * (w / n) + lo THEN i0 - 1 ELSE i0 END AS i1 FROM c0),
c2 AS (SELECT *, CASE WHEN i1 < n - 1 AND v >= (CASE WHEN i1 + 1 = n THEN hi ELSE (i1 + 1) * (w / n) + lo END)
                      THEN i1 + 1 ELSE i1 END AS bin FROM c1),
yb AS (SELECT rid, bin AS y_bin FROM c2 UNION ALL SELECT rid, 0 FROM ys WHERE hi = lo)
SELECT r.x, r.y, CAST(xb.x_bin AS INTEGER) AS x_bin, CAST(yb.y_bin AS INTEGER) AS y_bin, CAST(count(*) AS BIGINT) AS rows
FROM rows_ r JOIN xb USING (rid) JOIN yb USING (rid)
GROUP BY 1, 2, 3, 4
