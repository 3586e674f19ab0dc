-- Lines dated inside the dashboards' shared range.
SELECT * FROM invoice_lines WHERE invoice_date BETWEEN DATE '2022-02-01' AND DATE '2022-07-31'
