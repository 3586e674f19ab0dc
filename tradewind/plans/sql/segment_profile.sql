-- Share of each fixed segment's customers buying each product of its territory.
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
)
SELECT segment, product_code, buyers, members, share FROM prof
