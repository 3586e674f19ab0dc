-- Amount per (DC, salesman) with the DC total and its dense rank.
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
SELECT p.dc_code, p.salesman_code, p.net_amount, d.dc_total, d.dc_rank
FROM (SELECT dc_code, salesman_code, sum(net_amount) AS net_amount FROM facts GROUP BY ALL) p
JOIN (
  SELECT dc_code, dc_total, CAST(dense_rank() OVER (ORDER BY dc_total DESC NULLS LAST) AS INTEGER) AS dc_rank
  FROM (SELECT dc_code, sum(net_amount) AS dc_total FROM facts GROUP BY dc_code)
) d ON p.dc_code IS NOT DISTINCT FROM d.dc_code
