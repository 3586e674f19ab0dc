-- The first ten lines in file order.
SELECT * FROM invoice_lines ORDER BY line_id LIMIT 10
