-- Summed quantity per (invoice, product).
SELECT invoice_id, product_code, coalesce(sum(qty), 0) AS qty
FROM invoice_lines WHERE product_code IS NOT NULL GROUP BY invoice_id, product_code
