-- Net amount per English month name, years merged.
SELECT strftime(invoice_date, '%B') AS month_name, sum(net_amount) AS net_amount
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1
