-- Customers with their planned calls on customer and salesman.
SELECT m.line_id AS customer_line_id, m.customer_code, m.salesman_code, m.dc_code,
       v.line_id AS visit_line_id, v.date_plan, v.visit_call, v.effective_call
FROM customer_master m
LEFT JOIN visit_plans v ON m.customer_code = v.customer_code AND m.salesman_code = v.salesman_code
