-- Net amount and lines at each level of region, province, district.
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
SELECT region, province, district, 0 AS level, sum(net_amount) AS net_amount, count(*) AS lines FROM facts GROUP BY ALL
UNION ALL SELECT region, province, NULL, 1, sum(net_amount), count(*) FROM facts GROUP BY region, province
UNION ALL SELECT region, NULL, NULL, 2, sum(net_amount), count(*) FROM facts GROUP BY region
UNION ALL SELECT NULL, NULL, NULL, 3, sum(net_amount), count(*) FROM facts
