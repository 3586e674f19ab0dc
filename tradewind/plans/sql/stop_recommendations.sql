-- Ten pitch slots per fixed-segment member from its signature product's recommendations.
WITH RECURSIVE buyers AS (SELECT DISTINCT customer_code FROM invoice_lines WHERE product_code IS NOT NULL),
tc AS (
  SELECT salesman_code, customer_code, latitude, longitude FROM customer_points
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND customer_code IN (SELECT customer_code FROM buyers)
),
big AS (SELECT salesman_code FROM tc GROUP BY salesman_code HAVING count(DISTINCT customer_code) >= 2),
stops AS (
  SELECT salesman_code, customer_code, latitude, longitude,
         salesman_code || '_' || CAST((row_number() OVER (PARTITION BY salesman_code ORDER BY customer_code) - 1) // 45 AS VARCHAR) AS segment
  FROM tc WHERE salesman_code IN (SELECT salesman_code FROM big)
),
vec AS (
  SELECT DISTINCT t.salesman_code, t.customer_code, l.product_code
  FROM tc t JOIN invoice_lines l ON l.customer_code = t.customer_code WHERE l.product_code IS NOT NULL
),
members AS (SELECT salesman_code, segment, count(*) AS m FROM stops GROUP BY ALL),
tp AS (SELECT DISTINCT salesman_code, product_code FROM vec),
buy AS (SELECT s.segment, v.product_code, count(*) AS b FROM vec v JOIN stops s ON s.customer_code = v.customer_code GROUP BY ALL),
prof AS (
  SELECT m.segment, tp.product_code, coalesce(buy.b, 0) AS buyers, m.m AS members, coalesce(buy.b, 0) / m.m AS share
  FROM members m JOIN tp USING (salesman_code) LEFT JOIN buy ON buy.segment = m.segment AND buy.product_code = tp.product_code
),
dim AS (
  SELECT product_code, product_name, category, subcategory FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY line_id DESC) AS rn
    FROM invoice_lines WHERE product_code IS NOT NULL
  ) WHERE rn = 1
),
sig AS (
  SELECT segment, product_code FROM (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, product_code) AS rn FROM prof
  ) WHERE rn = 1
),
stamped AS (
  SELECT s.salesman_code, s.segment, s.customer_code, g.product_code, d.product_name, d.category, d.subcategory
  FROM stops s JOIN sig g USING (segment) LEFT JOIN dim d USING (product_code)
),
q AS (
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
recs AS (
  SELECT t.product_input, t.rank, t.product_code, t.score AS cosine_similarity,
         d.product_name AS pi_product_name, d.category AS pi_category, d.subcategory AS pi_subcategory
  FROM top t LEFT JOIN dim d ON d.product_code = t.product_input
)
SELECT st.customer_code, CAST(sl.slot AS INTEGER) AS slot, coalesce(r.product_code, 0) AS product_reco
FROM stamped st CROSS JOIN range(0, 10) AS sl(slot)
LEFT JOIN recs r ON r.product_input = st.product_code AND r.rank = sl.slot + 1
