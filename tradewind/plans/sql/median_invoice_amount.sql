-- Median net value of an invoice.
SELECT median(CAST(amt AS DOUBLE)) AS median_amount
FROM (SELECT invoice_id, sum(net_amount) AS amt FROM invoice_lines GROUP BY invoice_id)
