-- Province, district, DC amounts with invoice medians and sums; DCs ascending by amount.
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
it AS (SELECT invoice_id, sum(net_amount) AS amt, sum(qty) AS q FROM invoice_lines GROUP BY invoice_id),
amt AS (SELECT province, district, dc_code, sum(net_amount) AS net_amount FROM facts GROUP BY ALL),
inv AS (SELECT DISTINCT province, district, dc_code, invoice_id FROM facts),
st AS (
  SELECT province, district, dc_code, median(CAST(amt AS DOUBLE)) AS am, sum(q) AS qs, median(q) AS qm
  FROM inv JOIN it USING (invoice_id) GROUP BY ALL
)
SELECT a.province, a.district, a.dc_code, a.net_amount, st.am AS invoice_amount_median,
       st.qs AS invoice_qty_sum, st.qm AS invoice_qty_median,
       CAST(row_number() OVER (PARTITION BY a.province, a.district ORDER BY a.net_amount ASC NULLS FIRST, a.dc_code ASC NULLS LAST) AS INTEGER) AS dc_order
FROM amt a LEFT JOIN st ON a.province IS NOT DISTINCT FROM st.province
  AND a.district IS NOT DISTINCT FROM st.district AND a.dc_code IS NOT DISTINCT FROM st.dc_code
