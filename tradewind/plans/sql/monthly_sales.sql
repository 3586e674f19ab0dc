-- Net amount per calendar month.
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(net_amount) AS net_amount
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1 ORDER BY 1
