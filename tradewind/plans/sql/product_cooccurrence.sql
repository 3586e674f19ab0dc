-- Quantity-weighted co-purchase strength of product pairs.
WITH q AS (
  SELECT invoice_id, product_code AS p, coalesce(sum(qty), 0) AS q
  FROM invoice_lines WHERE product_code IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT a.p AS i, b.p AS j, sum(a.q * b.q) AS w
  FROM q a JOIN q b ON a.invoice_id = b.invoice_id AND a.p <> b.p
  GROUP BY ALL HAVING sum(a.q * b.q) <> 0
),
nrm AS (SELECT i, sqrt(sum(w * w)) AS n FROM c GROUP BY i),
s AS (
  SELECT x.i AS a, y.i AS b, sum(x.w * y.w) / (na.n * nb.n) AS score
  FROM c x JOIN c y ON x.j = y.j AND x.i <> y.i
  JOIN nrm na ON na.i = x.i JOIN nrm nb ON nb.i = y.i
  GROUP BY x.i, y.i, na.n, nb.n
)
SELECT i AS product_a, j AS product_b, w AS weight FROM c WHERE i < j
