-- Device models ranked by revenue per report user.
WITH items AS (
  SELECT report_id, CAST(i - 1 AS INTEGER) AS item_index, query, data[i] AS item
  FROM (SELECT *, generate_subscripts(data, 1) AS i FROM audience_reports)
),
flat AS (
  SELECT report_id, item_index,
         item.dimensions[list_position(query.dimensions, 'ga:deviceCategory')].name AS device_category,
         item.dimensions[list_position(query.dimensions, 'ga:mobileDeviceBranding')].name AS mobile_phone,
         item.dimensions[list_position(query.dimensions, 'ga:mobileDeviceModel')].name AS mobile_phone_model,
         CAST(try_strptime(item.dimensions[list_position(query.dimensions, 'ga:date')].name, '%Y%m%d') AS DATE) AS date,
         item.metrics[list_position(query.metrics, 'ga:users')] AS users,
         item.metrics[list_position(query.metrics, 'ga:sessions')] AS sessions
  FROM items
),
aud AS (
  SELECT device_category, mobile_phone, mobile_phone_model, sum(users) AS qty_user FROM flat
  WHERE device_category IS NOT NULL AND mobile_phone IS NOT NULL AND mobile_phone_model IS NOT NULL
    AND date IS NOT NULL AND users IS NOT NULL
  GROUP BY 1, 2, 3 HAVING sum(users) >= 3
),
rev AS (
  SELECT CASE WHEN deviceCategory <> 'None' THEN deviceCategory END AS device_category,
         CASE WHEN mobilePhone <> 'None' THEN mobilePhone END AS mobile_phone,
         CASE WHEN mobilePhoneModel <> 'None' THEN mobilePhoneModel END AS mobile_phone_model,
         CASE WHEN regexp_matches(trim(revenue), '^[+-]?[0-9]+(,[0-9]+)?$')
              THEN CAST(replace(trim(revenue), ',', '.') AS DOUBLE) END AS revenue
  FROM device_revenue
),
per AS (
  SELECT a.mobile_phone_model, max(r.revenue / a.qty_user) AS arpu
  FROM aud a JOIN rev r ON a.device_category = r.device_category AND a.mobile_phone = r.mobile_phone
                       AND a.mobile_phone_model = r.mobile_phone_model
  GROUP BY 1
)
SELECT mobile_phone_model, arpu,
       CAST(row_number() OVER (ORDER BY arpu DESC NULLS LAST, mobile_phone_model) AS INTEGER) AS rank
FROM per
