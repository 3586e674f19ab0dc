-- Customer rows per customer type, smallest first.
SELECT customer_type, count(*) AS customers FROM customer_master
WHERE customer_type IS NOT NULL GROUP BY customer_type ORDER BY customers, customer_type
