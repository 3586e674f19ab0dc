-- Lines matching the selected (category, year, month) tuples, null category matching null.
SELECT * FROM invoice_lines
WHERE (category = 'ENERGY DRINK' AND year(invoice_date) = 2022 AND month(invoice_date) = 3)
   OR (category = 'SODA' AND year(invoice_date) = 2022 AND month(invoice_date) = 7)
   OR (category IS NULL AND year(invoice_date) = 2022 AND month(invoice_date) = 5)
