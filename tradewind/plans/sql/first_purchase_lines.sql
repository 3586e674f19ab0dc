-- Lowest-line_id line of every (customer, product) pair, nulls forming pairs.
SELECT line_id, invoice_id, invoice_date, customer_code, product_code, qty, net_amount, discount,
       unit_price, product_name, category, subcategory, extracted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_code, product_code ORDER BY line_id) AS rn
  FROM invoice_lines
)
WHERE rn = 1
