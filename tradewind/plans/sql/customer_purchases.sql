-- Route-planning customers joined to their invoice lines.
SELECT p.customer_code, p.salesman_code, p.latitude, p.longitude, l.line_id, l.invoice_id, l.product_code, l.qty
FROM customer_points p JOIN invoice_lines l ON p.customer_code = l.customer_code
