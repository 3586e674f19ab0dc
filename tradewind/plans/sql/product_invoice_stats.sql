-- Whole-invoice totals of the invoices containing each product, each invoice once.
WITH it AS (SELECT invoice_id, sum(net_amount) AS amt, sum(qty) AS q FROM invoice_lines GROUP BY invoice_id),
pi AS (SELECT DISTINCT product_code, invoice_id FROM invoice_lines WHERE product_code IS NOT NULL)
SELECT product_code, count(*) AS invoices, sum(q) AS qty_sum, avg(q) AS qty_mean, median(q) AS qty_median,
       sum(amt) AS amount_sum, median(CAST(amt AS DOUBLE)) AS amount_median
FROM pi JOIN it USING (invoice_id)
GROUP BY product_code
