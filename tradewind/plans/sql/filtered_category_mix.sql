-- Category mix of facts from April to June 2022 in DCs D100 to D499.
WITH u AS (
  SELECT customer_code, dc_code, salesman_code, region, province, district
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY line_id) AS rn FROM customer_master)
  WHERE rn = 1
),
facts AS (
  SELECT l.line_id, l.invoice_id, l.invoice_date, l.customer_code, l.product_code, l.qty, l.net_amount,
         l.product_name, l.category, l.subcategory, u.dc_code, u.salesman_code, u.region, u.province, u.district
  FROM invoice_lines l LEFT JOIN u ON l.customer_code = u.customer_code
),
k AS (
  SELECT * FROM facts
  WHERE invoice_date BETWEEN DATE '2022-04-01' AND DATE '2022-06-30' AND dc_code BETWEEN 'D100' AND 'D499'
)
SELECT category, sum(net_amount) AS net_amount,
       100.0 * CAST(sum(net_amount) AS DOUBLE) / CAST((SELECT sum(net_amount) FROM k) AS DOUBLE) AS percent
FROM k GROUP BY category
