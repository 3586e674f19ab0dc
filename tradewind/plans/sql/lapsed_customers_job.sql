-- Customers silent for longer than their longest gap between two purchase days.
WITH l AS (
  SELECT * REPLACE (trim(customer_code, ' ') AS customer_code)
  FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
),
d AS (
  SELECT *, min(CAST(extracted_at AS DATE)) OVER (
    PARTITION BY invoice_id, invoice_date, customer_code, product_code, qty, net_amount, discount, unit_price,
                 product_name, category, subcategory) AS first_day
  FROM l
),
sales AS (SELECT * FROM d WHERE CAST(extracted_at AS DATE) = first_day),
cust AS (SELECT customer_code, salesman_code FROM customer_points QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY line_id) = 1),
days AS (
  SELECT customer_code, invoice_date AS day, sum(net_amount) AS net_amount FROM sales
  WHERE customer_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL HAVING max(CASE WHEN qty > 0 THEN 1 ELSE 0 END) = 1
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_code ORDER BY day) AS gap FROM days),
c AS (
  SELECT customer_code, max(day) AS last_purchase, (SELECT max(invoice_date) FROM sales) AS today,
         max(gap) AS longest_gap, count(*) AS purchase_days FROM gaps GROUP BY 1 HAVING count(*) > 1
),
f AS (
  SELECT salesman_code, c.*, today - last_purchase AS days_silent,
         (SELECT coalesce(sum(net_amount), 0) FROM sales s WHERE s.customer_code = c.customer_code) AS net_amount,
         (SELECT count(DISTINCT date_plan) FROM visit_plans v WHERE v.customer_code = c.customer_code AND visit_call = 1
          AND date_plan > last_purchase AND date_plan <= today) AS calls_since
  FROM c JOIN cust USING (customer_code) WHERE today - last_purchase > longest_gap
)
SELECT salesman_code, row_number() OVER (PARTITION BY salesman_code ORDER BY net_amount DESC, customer_code) AS rank, customer_code,
       last_purchase, days_silent, longest_gap, purchase_days, calls_since, net_amount
FROM f
