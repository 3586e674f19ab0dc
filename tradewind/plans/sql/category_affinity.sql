-- Categories held by the same invoices.
WITH d AS (
  SELECT product_code, category FROM invoice_lines WHERE product_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY line_id DESC) = 1
),
h AS (SELECT DISTINCT invoice_id, d.category FROM invoice_lines JOIN d USING (product_code) WHERE d.category IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM h GROUP BY 1),
p AS (
  SELECT a.category AS a, b.category AS b, count(*) AS j
  FROM h a JOIN h b ON a.invoice_id = b.invoice_id AND a.category <> b.category GROUP BY ALL
)
SELECT a AS base_category, b AS other_category, x.n AS base_invoices, j AS joint_invoices, j / x.n AS confidence,
       (j / x.n) / (y.n / (SELECT count(DISTINCT invoice_id) FROM invoice_lines WHERE product_code IS NOT NULL)) AS lift
FROM p JOIN n x ON x.category = a JOIN n y ON y.category = b
