-- Recommendations for the product with the most lines.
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
prods AS (SELECT DISTINCT product_code AS p FROM invoice_lines WHERE product_code IS NOT NULL),
allp AS (
  SELECT a.p AS product_input, b.p AS product_code, coalesce(s.score, 0) AS score
  FROM prods a JOIN prods b ON a.p <> b.p LEFT JOIN s ON s.a = a.p AND s.b = b.p
),
top AS (
  SELECT product_input, CAST(row_number() OVER (PARTITION BY product_input ORDER BY round(score, 9) DESC, product_code) AS INTEGER) AS rank,
         product_code, score
  FROM allp QUALIFY rank <= 10
),
dim AS (
  SELECT product_code, product_name, category, subcategory FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY line_id DESC) AS rn
    FROM invoice_lines WHERE product_code IS NOT NULL
  ) WHERE rn = 1
),
recs AS (
  SELECT t.product_input, t.rank, t.product_code, t.score AS cosine_similarity,
         d.product_name AS pi_product_name, d.category AS pi_category, d.subcategory AS pi_subcategory
  FROM top t LEFT JOIN dim d ON d.product_code = t.product_input
),
chosen AS (
  SELECT product_code FROM invoice_lines WHERE product_code IS NOT NULL
  GROUP BY product_code ORDER BY count(*) DESC, product_code LIMIT 1
)
SELECT r.product_code, d.product_name, d.category, d.subcategory, median(r.cosine_similarity) AS median_similarity
FROM recs r JOIN dim d ON d.product_code = r.product_code
WHERE r.product_input IN (SELECT product_code FROM chosen)
GROUP BY r.product_code, d.product_name, d.category, d.subcategory
ORDER BY median_similarity, r.product_code
