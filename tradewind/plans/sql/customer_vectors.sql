-- Products bought by each located, buying customer, per salesman.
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
)
SELECT salesman_code, customer_code, product_code FROM vec
