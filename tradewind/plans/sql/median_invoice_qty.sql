-- Median units on an invoice.
SELECT median(q) AS median_qty FROM (SELECT invoice_id, sum(qty) AS q FROM invoice_lines GROUP BY invoice_id)
