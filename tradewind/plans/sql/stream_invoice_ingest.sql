-- The lines table after ingesting every delivery once per line_id.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY extracted_at) AS rn FROM invoice_lines)
  WHERE rn = 1
)
SELECT * FROM d
