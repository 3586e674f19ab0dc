-- Category -> product amounts, percent, and whole-invoice quantity sum and median, with category subtotals.
WITH it AS (SELECT invoice_id, sum(qty) AS q FROM invoice_lines GROUP BY invoice_id),
tot AS (SELECT sum(net_amount) AS t FROM invoice_lines),
g AS (
  SELECT category, product_code, 0 AS level, invoice_id, net_amount FROM invoice_lines
  UNION ALL SELECT category, NULL, 1, invoice_id, net_amount FROM invoice_lines
),
amt AS (SELECT level, category, product_code, sum(net_amount) AS net_amount FROM g GROUP BY ALL),
inv AS (SELECT DISTINCT level, category, product_code, invoice_id FROM g),
st AS (SELECT level, category, product_code, sum(q) AS s, median(q) AS m FROM inv JOIN it USING (invoice_id) GROUP BY ALL)
SELECT a.category, a.product_code, a.level, a.net_amount,
       100.0 * CAST(a.net_amount AS DOUBLE) / CAST((SELECT t FROM tot) AS DOUBLE) AS percent,
       st.s AS invoice_qty_sum, st.m AS invoice_qty_median
FROM amt a LEFT JOIN st ON a.level = st.level AND a.category IS NOT DISTINCT FROM st.category
  AND a.product_code IS NOT DISTINCT FROM st.product_code
