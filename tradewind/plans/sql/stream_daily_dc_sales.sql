-- Daily net amount and lines per DC over de-duplicated lines.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY extracted_at) AS rn FROM invoice_lines)
  WHERE rn = 1
),
u AS (
  SELECT customer_code, dc_code FROM (SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY line_id) AS rn FROM customer_master)
  WHERE rn = 1
)
SELECT d.invoice_date, u.dc_code, sum(d.net_amount) AS net_amount, count(*) AS lines
FROM d LEFT JOIN u ON d.customer_code = u.customer_code GROUP BY ALL
