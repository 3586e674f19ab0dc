-- Route-planning customers with both coordinates.
SELECT * FROM customer_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
