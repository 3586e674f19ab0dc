-- Each sale once: lines extracted again on a later UTC day go, equal lines of one day stay.
WITH l AS (
  SELECT * REPLACE (trim(customer_code, ' ') AS customer_code)
  FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
),
d AS (
  SELECT *, min(CAST(extracted_at AS DATE)) OVER (
    PARTITION BY invoice_id, invoice_date, customer_code, product_code, qty, net_amount, discount, unit_price,
                 product_name, category, subcategory) AS first_day
  FROM l
)
SELECT line_id, invoice_id, invoice_date, customer_code, product_code, qty, net_amount, discount, unit_price,
       product_name, category, subcategory, extracted_at,
       coalesce(customer_code IN (SELECT trim(customer_code, ' ') FROM customer_master WHERE customer_code IS NOT NULL), false) AS known_customer
FROM d WHERE CAST(extracted_at AS DATE) = first_day
