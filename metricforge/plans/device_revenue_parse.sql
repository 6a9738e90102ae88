-- Typed device revenue: 'None' is NULL, decimal comma read as a point.
SELECT CASE WHEN deviceCategory <> 'None' THEN deviceCategory END AS device_category,
       CASE WHEN mobilePhone <> 'None' THEN mobilePhone END AS mobile_phone,
       CASE WHEN mobilePhoneModel <> 'None' THEN mobilePhoneModel END AS mobile_phone_model,
       CASE WHEN regexp_matches(trim(revenue), '^[+-]?[0-9]+(,[0-9]+)?$')
            THEN CAST(replace(trim(revenue), ',', '.') AS DOUBLE) END AS revenue
FROM device_revenue
