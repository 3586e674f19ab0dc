-- Revenue of every line: unit price times quantity less the discount.
SELECT line_id, invoice_id, product_code, unit_price * qty - CAST(discount AS DOUBLE) AS revenue
FROM invoice_lines
