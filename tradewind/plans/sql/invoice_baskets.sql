-- Distinct non-null products per invoice, ascending.
SELECT invoice_id, list_sort(list(DISTINCT product_code)) AS items
FROM invoice_lines WHERE product_code IS NOT NULL GROUP BY invoice_id
