-- Net amount and revenue per product, rounded half-even to two places.
SELECT product_code,
       CAST(round_even(sum(net_amount), 2) AS DECIMAL(28, 2)) AS net_total,
       CAST(round_even(sum(CAST(unit_price * qty - CAST(discount AS DOUBLE) AS DECIMAL(28, 6))), 2) AS DOUBLE) AS revenue_total
FROM invoice_lines
WHERE product_code IS NOT NULL
GROUP BY product_code
