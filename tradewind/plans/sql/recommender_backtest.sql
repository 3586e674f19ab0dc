-- Hits of similar products and of best-sellers among July's new purchases.
WITH l AS (
  SELECT * FROM invoice_lines WHERE customer_code IS NOT NULL AND product_code IS NOT NULL AND invoice_date IS NOT NULL
),
past AS (SELECT * FROM l WHERE invoice_date < DATE '2022-07-01'),
q AS (
  SELECT invoice_id, product_code AS p, coalesce(sum(qty), 0) AS q
  FROM past GROUP BY ALL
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
),
bought AS (SELECT DISTINCT customer_code, product_code FROM past),
new AS (
  SELECT DISTINCT customer_code, product_code FROM l
  WHERE invoice_date BETWEEN DATE '2022-07-01' AND DATE '2022-07-31' AND customer_code IN (SELECT customer_code FROM bought)
  EXCEPT SELECT * FROM bought
),
p AS (SELECT product_code, count(*) AS buyers FROM bought GROUP BY 1),
open AS (
  SELECT c.customer_code, p.* FROM (SELECT DISTINCT customer_code FROM new) c CROSS JOIN p
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_code = c.customer_code AND b.product_code = p.product_code)
),
scored AS (
  SELECT o.customer_code, o.product_code, o.buyers, coalesce(sum(s.score), 0) AS score
  FROM open o JOIN bought b ON b.customer_code = o.customer_code LEFT JOIN s ON s.a = b.product_code AND s.b = o.product_code
  GROUP BY ALL
),
lists AS (
  SELECT 'similar' AS method, customer_code, product_code,
         row_number() OVER (PARTITION BY customer_code ORDER BY round(score, 9) DESC, product_code) AS rank FROM scored
  UNION ALL
  SELECT 'popular', customer_code, product_code,
         row_number() OVER (PARTITION BY customer_code ORDER BY buyers DESC, product_code) FROM scored
)
SELECT m AS method, CAST(k AS INTEGER) AS list_length, (SELECT count(DISTINCT customer_code) FROM new) AS customers,
       count(n.product_code) AS hits, count(n.product_code) / count(*) AS precision,
       count(n.product_code) / (SELECT count(*) FROM new) AS recall
FROM (VALUES ('similar'), ('popular')) a(m), range(1, 11) b(k)
JOIN lists ON method = m AND rank <= k LEFT JOIN new n ON n.customer_code = lists.customer_code AND n.product_code = lists.product_code
GROUP BY ALL
