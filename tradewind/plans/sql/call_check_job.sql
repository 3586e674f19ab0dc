-- Calls against invoices, day by day, and sale days without a call.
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
calls AS (
  SELECT salesman_code, customer_code, date_plan AS day, coalesce(max(effective_call), 0) = 1 AS reported
  FROM visit_plans WHERE visit_call = 1 OR effective_call = 1 GROUP BY ALL
)
SELECT c.salesman_code, c.customer_code, c.day,
       CASE WHEN reported AND d.day IS NOT NULL THEN 'confirmed' WHEN reported THEN 'no_invoice'
            WHEN d.day IS NOT NULL THEN 'not_reported' ELSE 'no_sale' END AS status, d.net_amount
FROM calls c LEFT JOIN days d ON d.customer_code = c.customer_code AND d.day = c.day
UNION ALL
SELECT cust.salesman_code, d.customer_code, d.day, 'no_call', d.net_amount
FROM days d LEFT JOIN cust ON cust.customer_code = d.customer_code
WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE c.customer_code = d.customer_code AND c.day = d.day)
