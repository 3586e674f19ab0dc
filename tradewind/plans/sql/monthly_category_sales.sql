-- 2022 amounts per month and category, plus each month's total.
SELECT 2022 AS year, month(invoice_date) AS month, category, false AS is_total, sum(net_amount) AS net_amount
FROM invoice_lines WHERE year(invoice_date) = 2022 GROUP BY 2, 3
UNION ALL
SELECT 2022, month(invoice_date), NULL, true, sum(net_amount)
FROM invoice_lines WHERE year(invoice_date) = 2022 GROUP BY 2
