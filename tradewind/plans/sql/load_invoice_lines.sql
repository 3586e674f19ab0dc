-- Every delivered line, unchanged.
SELECT * FROM invoice_lines
