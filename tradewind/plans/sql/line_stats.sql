-- Per category: distinct invoices, total and median line quantity, median line amount.
SELECT category, count(DISTINCT invoice_id) AS invoices, sum(qty) AS total_qty, median(qty) AS median_qty,
       median(CAST(net_amount AS DOUBLE)) AS median_net_amount
FROM invoice_lines GROUP BY category
