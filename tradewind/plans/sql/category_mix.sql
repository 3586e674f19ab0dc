-- Net amount and percent of all sales per category, the null category included.
WITH t AS (SELECT sum(net_amount) AS total FROM invoice_lines)
SELECT category, sum(net_amount) AS net_amount,
       100.0 * CAST(sum(net_amount) AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) AS percent
FROM invoice_lines GROUP BY category ORDER BY net_amount DESC, category NULLS LAST
