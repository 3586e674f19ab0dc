-- Both customer files under one set of column names.
SELECT 'master' AS source, line_id, dc_code, dc_name, region, customer_code, customer_name, customer_type,
       district_local, province_local, salesman_code, latitude, longitude, province, province_id, district, district_id
FROM customer_master
UNION ALL
SELECT 'points', line_id, NULL, NULL, NULL, customer_code, NULL, NULL, NULL, NULL, salesman_code, latitude,
       longitude, NULL, NULL, NULL, NULL
FROM customer_points
