-- The top three DCs over all facts with their May 2022 amounts.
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
top AS (
  SELECT CAST(row_number() OVER (ORDER BY net_amount DESC NULLS LAST, dc_code) AS INTEGER) AS rank, dc_code
  FROM (SELECT dc_code, sum(net_amount) AS net_amount FROM facts WHERE dc_code IS NOT NULL GROUP BY dc_code)
  QUALIFY rank <= 3
),
may AS (
  SELECT dc_code, sum(net_amount) AS net_amount FROM facts
  WHERE invoice_date BETWEEN DATE '2022-05-01' AND DATE '2022-05-31' GROUP BY dc_code
)
SELECT top.rank, top.dc_code, coalesce(may.net_amount, 0) AS net_amount
FROM top LEFT JOIN may ON top.dc_code = may.dc_code
