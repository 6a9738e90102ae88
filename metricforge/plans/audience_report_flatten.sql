-- One typed row per report page item, values matched to the query's names.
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
)
SELECT * FROM flat
