-- Category x month-of-year amounts with category, month and grand totals.
WITH d AS (SELECT category, month(invoice_date) AS month, net_amount FROM invoice_lines WHERE invoice_date IS NOT NULL)
SELECT category, CAST(ceil(month / 3.0) AS INTEGER) AS quarter, month, 'cell' AS cell_type, sum(net_amount) AS net_amount
FROM d GROUP BY category, month
UNION ALL SELECT category, NULL, NULL, 'category_total', sum(net_amount) FROM d GROUP BY category
UNION ALL SELECT NULL, CAST(ceil(month / 3.0) AS INTEGER), month, 'month_total', sum(net_amount) FROM d GROUP BY month
UNION ALL SELECT NULL, NULL, NULL, 'grand_total', sum(net_amount) FROM d
