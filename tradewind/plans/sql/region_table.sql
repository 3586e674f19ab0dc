-- Province, region, district amounts, percent and median invoice quantity with subtotals.
WITH u AS (
  SELECT customer_code, dc_code, salesman_code, region, province, district
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY line_id) AS rn FROM customer_master)
  WHERE rn = 1
),
facts AS (
  SELECT l.line_id, l.invoice_id, l.invoice_date, l.customer_code, l.product_code, l.qty, l.net_amount,
         l.product_name, l.category, l.subcategory, u.dc_code, u.salesman_code, u.region, u.province, u.district
  FROM invoice_lines l LEFT JOIN u ON l.customer_code = u.customer_code
),
it AS (SELECT invoice_id, sum(qty) AS q FROM invoice_lines GROUP BY invoice_id),
tot AS (SELECT sum(net_amount) AS t FROM facts),
g AS (
  SELECT province, region, district, 0 AS level, invoice_id, net_amount FROM facts
  UNION ALL SELECT province, region, NULL, 1, invoice_id, net_amount FROM facts
  UNION ALL SELECT province, NULL, NULL, 2, invoice_id, net_amount FROM facts
  UNION ALL SELECT NULL, NULL, NULL, 3, invoice_id, net_amount FROM facts
),
amt AS (SELECT level, province, region, district, sum(net_amount) AS net_amount FROM g GROUP BY ALL),
inv AS (SELECT DISTINCT level, province, region, district, invoice_id FROM g),
st AS (SELECT level, province, region, district, median(q) AS m FROM inv JOIN it USING (invoice_id) GROUP BY ALL)
SELECT a.province, a.region, a.district, a.level, a.net_amount,
       100.0 * CAST(a.net_amount AS DOUBLE) / CAST((SELECT t FROM tot) AS DOUBLE) AS percent,
       st.m AS invoice_qty_median
FROM amt a LEFT JOIN st ON a.level = st.level AND a.province IS NOT DISTINCT FROM st.province
  AND a.region IS NOT DISTINCT FROM st.region AND a.district IS NOT DISTINCT FROM st.district
