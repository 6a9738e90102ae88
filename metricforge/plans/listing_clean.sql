-- Typed, imputed and trimmed property adverts with derived columns.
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
)
SELECT * FROM clean
