-- Attributes of each product from its highest-line_id line.
SELECT product_code, product_name, category, subcategory
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY line_id DESC) AS rn
  FROM invoice_lines WHERE product_code IS NOT NULL
)
WHERE rn = 1
