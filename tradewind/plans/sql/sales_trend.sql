-- Least-squares line through the monthly sales points, x in days since 1970-01-01.
WITH m AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(sum(net_amount) AS DOUBLE) AS y
  FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1
),
p AS (SELECT CAST(month - DATE '1970-01-01' AS DOUBLE) AS x, y FROM m)
SELECT count(*) AS points,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p
