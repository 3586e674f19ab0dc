-- Amount per province and mean location of its first-listed customers.
WITH u AS (
  SELECT customer_code, dc_code, salesman_code, region, province, district
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY line_id) AS rn FROM customer_master)
  WHERE rn = 1
),
facts AS (
  SELECT l.line_id, l.invoice_id, l.invoice_date, l.customer_code, l.product_code, l.qty, l.net_amount,
         l.product_name, l.category, l.subcategory, u.dc_code, u.salesman_code, u.region, u.province, u.district
  FROM invoice_lines l LEFT JOIN u ON l.customer_code = u.customer_code
)
SELECT f.province, f.net_amount, c.latitude, c.longitude
FROM (SELECT province, sum(net_amount) AS net_amount FROM facts WHERE province IS NOT NULL GROUP BY province) f
LEFT JOIN (
  SELECT province, avg(latitude) AS latitude, avg(longitude) AS longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY line_id) AS rn FROM customer_master)
  WHERE rn = 1 GROUP BY province
) c ON f.province = c.province
