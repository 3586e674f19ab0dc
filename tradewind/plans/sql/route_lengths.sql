-- Legs and total length of each fixed segment's route.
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
walk(segment, customer_code, la, lo, seq, visited) AS (
  SELECT segment, customer_code, latitude, longitude, 0, [customer_code] FROM (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY customer_code) AS rn FROM stops
  ) WHERE rn = 1
  UNION ALL
  SELECT segment, customer_code, la, lo, seq, visited FROM (
    SELECT w.segment, s.customer_code, s.latitude AS la, s.longitude AS lo, w.seq + 1 AS seq,
           list_append(w.visited, s.customer_code) AS visited,
           row_number() OVER (
             PARTITION BY w.segment
             ORDER BY sqrt((s.latitude - w.la) * (s.latitude - w.la) + (s.longitude - w.lo) * (s.longitude - w.lo)), s.customer_code
           ) AS rn
    FROM walk w JOIN stops s ON s.segment = w.segment AND NOT list_contains(w.visited, s.customer_code)
  ) WHERE rn = 1
),
legs AS (
  SELECT segment, CAST(seq AS INTEGER) AS sequence_id, customer_code,
         sqrt((la - lag(la) OVER w) * (la - lag(la) OVER w) + (lo - lag(lo) OVER w) * (lo - lag(lo) OVER w)) AS leg
  FROM walk WINDOW w AS (PARTITION BY segment ORDER BY seq)
)
SELECT segment, sequence_id, customer_code, leg, coalesce(sum(leg) OVER (PARTITION BY segment), 0) AS route_length FROM legs
