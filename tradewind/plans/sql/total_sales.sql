-- Total net amount of all lines.
SELECT sum(net_amount) AS net_amount FROM invoice_lines
