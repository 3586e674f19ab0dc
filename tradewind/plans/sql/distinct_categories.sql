-- Distinct values of both category levels, null included.
SELECT DISTINCT 'category' AS level, category AS value FROM invoice_lines
UNION ALL
SELECT DISTINCT 'subcategory' AS level, subcategory AS value FROM invoice_lines
