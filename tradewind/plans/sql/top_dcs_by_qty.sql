-- The three DCs whose invoices carry the most units, each invoice once per DC.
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
it AS (SELECT invoice_id, sum(qty) AS q FROM invoice_lines GROUP BY invoice_id),
d AS (
  SELECT dc_code, sum(q) AS invoice_qty
  FROM (SELECT DISTINCT dc_code, invoice_id FROM facts WHERE dc_code IS NOT NULL) JOIN it USING (invoice_id)
  GROUP BY dc_code
)
SELECT CAST(row_number() OVER (ORDER BY invoice_qty DESC NULLS LAST, dc_code) AS INTEGER) AS rank, dc_code, invoice_qty
FROM d QUALIFY rank <= 3
