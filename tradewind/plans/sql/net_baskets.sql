-- Per invoice, products whose summed quantity is at least one.
SELECT invoice_id, list_sort(coalesce(list(product_code) FILTER (WHERE q >= 1), [])) AS items
FROM (SELECT invoice_id, product_code, sum(qty) AS q FROM invoice_lines WHERE product_code IS NOT NULL GROUP BY ALL)
GROUP BY invoice_id
