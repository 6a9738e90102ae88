-- Raw locality spellings and their canonical names.
SELECT locality_name AS raw_name,
       regexp_replace(replace(locality_name, 'ë', 'e'), '^(urban settlement |settlement |village )', '') AS canonical_name,
       CAST(count(*) AS BIGINT) AS rows
FROM listings WHERE locality_name IS NOT NULL GROUP BY locality_name
