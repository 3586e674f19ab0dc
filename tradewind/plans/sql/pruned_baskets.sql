-- Net baskets of ten or more products, with products in under 5% of them removed.
WITH nb AS (
  SELECT invoice_id, list(product_code) FILTER (WHERE q >= 1) AS items
  FROM (SELECT invoice_id, product_code, sum(qty) AS q FROM invoice_lines WHERE product_code IS NOT NULL GROUP BY ALL)
  GROUP BY invoice_id
),
kept AS (SELECT invoice_id, items FROM nb WHERE len(coalesce(items, [])) >= 10),
m AS (SELECT count(*) AS m FROM kept),
ex AS (SELECT invoice_id, unnest(items) AS item FROM kept),
surv AS (SELECT item FROM ex GROUP BY item HAVING count(*) >= 0.05 * (SELECT m FROM m))
SELECT k.invoice_id, list_sort(coalesce(list(e.item) FILTER (WHERE e.item IS NOT NULL), [])) AS items
FROM kept k LEFT JOIN (SELECT * FROM ex WHERE item IN (SELECT item FROM surv)) e ON e.invoice_id = k.invoice_id
GROUP BY k.invoice_id
