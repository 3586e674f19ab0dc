-- Products that a customer never bought, by their summed similarity to what it buys.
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
),
d AS (
  SELECT product_code, product_name, category FROM invoice_lines WHERE product_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY line_id DESC) = 1
),
cust AS (SELECT customer_code, salesman_code FROM customer_points QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY line_id) = 1),
bought AS (
  SELECT DISTINCT customer_code, product_code FROM invoice_lines JOIN cust USING (customer_code) WHERE product_code IS NOT NULL
),
scored AS (
  SELECT x.customer_code, d.product_code, coalesce(sum(s.score), 0) AS score
  FROM (SELECT DISTINCT customer_code FROM bought) x CROSS JOIN d
  JOIN bought o ON o.customer_code = x.customer_code
  LEFT JOIN s ON s.a = o.product_code AND s.b = d.product_code
  WHERE NOT EXISTS (SELECT 1 FROM bought m WHERE m.customer_code = x.customer_code AND m.product_code = d.product_code)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY round(score, 9) DESC, product_code) AS rank FROM scored
)
SELECT salesman_code, customer_code, rank, product_code, product_name, category, score
FROM ranked JOIN d USING (product_code) JOIN cust USING (customer_code) WHERE rank <= 10
