-- Lines whose category is listed, null being a listed member.
SELECT * FROM invoice_lines WHERE category IN ('ENERGY DRINK', 'SODA') OR category IS NULL
