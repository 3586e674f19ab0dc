-- First-listed customer_master row per customer code.
SELECT line_id, customer_code, dc_code, salesman_code, region, province, district, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY line_id) AS rn FROM customer_master)
WHERE rn = 1
