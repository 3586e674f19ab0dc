-- Net amount, quantity and distinct invoices per product over de-duplicated lines.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY extracted_at) AS rn FROM invoice_lines)
  WHERE rn = 1
)
SELECT product_code, sum(net_amount) AS net_amount, sum(qty) AS qty, count(DISTINCT invoice_id) AS invoices
FROM d WHERE product_code IS NOT NULL GROUP BY product_code
