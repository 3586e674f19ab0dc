-- Count, mean, sample deviation, min, interpolated quartiles and max of every numeric column.
WITH long AS (
  SELECT 'invoice_lines' AS table_name, 'product_code' AS column_name, 'bigint' AS data_type, CAST(product_code AS DOUBLE) AS value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'qty' AS column_name, 'double' AS data_type, CAST(qty AS DOUBLE) AS value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'net_amount' AS column_name, 'decimal(18,4)' AS data_type, CAST(net_amount AS DOUBLE) AS value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'discount' AS column_name, 'decimal(18,4)' AS data_type, CAST(discount AS DOUBLE) AS value FROM invoice_lines
  UNION ALL
  SELECT 'invoice_lines' AS table_name, 'unit_price' AS column_name, 'double' AS data_type, CAST(unit_price AS DOUBLE) AS value FROM invoice_lines
  UNION ALL
  SELECT 'customer_master' AS table_name, 'latitude' AS column_name, 'double' AS data_type, CAST(latitude AS DOUBLE) AS value FROM customer_master
  UNION ALL
  SELECT 'customer_master' AS table_name, 'longitude' AS column_name, 'double' AS data_type, CAST(longitude AS DOUBLE) AS value FROM customer_master
  UNION ALL
  SELECT 'customer_master' AS table_name, 'province_id' AS column_name, 'bigint' AS data_type, CAST(province_id AS DOUBLE) AS value FROM customer_master
  UNION ALL
  SELECT 'customer_master' AS table_name, 'district_id' AS column_name, 'bigint' AS data_type, CAST(district_id AS DOUBLE) AS value FROM customer_master
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'seq_no' AS column_name, 'bigint' AS data_type, CAST(seq_no AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'plan' AS column_name, 'bigint' AS data_type, CAST(plan AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'call_plan' AS column_name, 'bigint' AS data_type, CAST(call_plan AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'visit_call' AS column_name, 'bigint' AS data_type, CAST(visit_call AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'out_of_plan' AS column_name, 'bigint' AS data_type, CAST(out_of_plan AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'call_out_of_plan' AS column_name, 'bigint' AS data_type, CAST(call_out_of_plan AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'new_customer' AS column_name, 'bigint' AS data_type, CAST(new_customer AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'call_new_customer' AS column_name, 'bigint' AS data_type, CAST(call_new_customer AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'effective_call' AS column_name, 'bigint' AS data_type, CAST(effective_call AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'visit_minute' AS column_name, 'bigint' AS data_type, CAST(visit_minute AS DOUBLE) AS value FROM visit_plans
  UNION ALL
  SELECT 'visit_plans' AS table_name, 'period_time' AS column_name, 'bigint' AS data_type, CAST(period_time AS DOUBLE) AS value FROM visit_plans
)
SELECT table_name, column_name, data_type, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY table_name, column_name, data_type
