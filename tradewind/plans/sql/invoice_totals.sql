-- Net amount, units and lines of every invoice.
SELECT invoice_id, sum(net_amount) AS net_amount, sum(qty) AS qty, count(*) AS lines
FROM invoice_lines GROUP BY invoice_id
