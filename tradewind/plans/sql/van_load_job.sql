-- Per planned day, what its customers usually bought before it: summed quantity over purchase days.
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
sales AS (
  SELECT customer_code, product_code, invoice_date, coalesce(qty, 0) AS qty FROM d
  WHERE CAST(extracted_at AS DATE) = first_day AND customer_code IS NOT NULL AND product_code IS NOT NULL AND invoice_date IS NOT NULL
),
stops AS (SELECT DISTINCT salesman_code, date_plan, customer_code FROM visit_plans WHERE plan = 1),
history AS (SELECT * FROM stops JOIN sales USING (customer_code) WHERE invoice_date < date_plan),
days AS (SELECT salesman_code, date_plan, customer_code, count(DISTINCT invoice_date) AS n FROM history GROUP BY ALL),
usual AS (
  SELECT salesman_code, date_plan, customer_code, product_code, greatest(sum(qty) / any_value(n), 0) AS units
  FROM history JOIN days USING (salesman_code, date_plan, customer_code) GROUP BY ALL
),
p AS (
  SELECT product_code, product_name, category FROM invoice_lines WHERE product_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY line_id DESC) = 1
)
SELECT salesman_code, date_plan, product_code, any_value(product_name) AS product_name, any_value(category) AS category,
       count(*) AS customers, sum(units) AS units
FROM usual JOIN p USING (product_code) GROUP BY salesman_code, date_plan, product_code HAVING round(sum(units), 6) > 0
