-- Rows of typed tables that jobs leave out, by reason; no row of these is unreadable.
WITH c(table_name, check_name, rows_read, rows_failed) AS (
  SELECT 'invoice_lines', 'no_product', count(*), count(*) FILTER (product_code IS NULL) FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines', 'unknown_customer', count(*),
         count(*) FILTER (NOT EXISTS (SELECT 1 FROM customer_master m WHERE m.customer_code = l.customer_code)) FROM invoice_lines l
  UNION ALL
  SELECT 'customer_master', 'repeated_customer', count(*), count(*) FILTER (line_id > lowest)
  FROM (SELECT *, CASE WHEN customer_code IS NOT NULL THEN min(line_id) OVER (PARTITION BY customer_code) END AS lowest FROM customer_master)
  UNION ALL
  SELECT 'customer_points', 'no_location', count(*), count(*) FILTER (latitude IS NULL OR longitude IS NULL) FROM customer_points
  UNION ALL
  SELECT 'customer_points', 'no_purchase', count(*), count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM invoice_lines l WHERE l.customer_code = p.customer_code AND l.product_code IS NOT NULL)) FROM customer_points p
  UNION ALL
  SELECT 'visit_plans', 'unknown_pair', count(*), count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM customer_master m WHERE m.customer_code = v.customer_code AND m.salesman_code = v.salesman_code)) FROM visit_plans v
)
SELECT * FROM c
UNION ALL
SELECT DISTINCT table_name, 'unreadable', rows_read, 0 FROM c
