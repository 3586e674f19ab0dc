"""Fixed schemas of the source tables.  Types are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

INVOICE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("net_amount", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

CUSTOMER_MASTER = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dc_code", T.StringType()),
        T.StructField("dc_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("district_local", T.StringType()),
        T.StructField("province_local", T.StringType()),
        T.StructField("salesman_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("province", T.StringType()),
        T.StructField("province_id", T.LongType()),
        T.StructField("district", T.StringType()),
        T.StructField("district_id", T.LongType()),
    ]
)

CUSTOMER_POINTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("salesman_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

VISIT_PLANS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("dc_code", T.StringType()),
        T.StructField("salesman_code", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("date_plan", T.DateType()),
        T.StructField("seq_no", T.LongType()),
        T.StructField("plan", T.LongType()),
        T.StructField("call_plan", T.LongType()),
        T.StructField("visit_call", T.LongType()),
        T.StructField("out_of_plan", T.LongType()),
        T.StructField("call_out_of_plan", T.LongType()),
        T.StructField("new_customer", T.LongType()),
        T.StructField("call_new_customer", T.LongType()),
        T.StructField("effective_call", T.LongType()),
        T.StructField("visit_minute", T.LongType()),
        T.StructField("period_time", T.LongType()),
        T.StructField("belong_to", T.StringType()),
    ]
)

# The unified customer table: both customer files under one set of names.
CUSTOMERS = T.StructType([T.StructField("source", T.StringType())] + list(CUSTOMER_MASTER.fields))

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "customer_master": CUSTOMER_MASTER,
    "customer_points": CUSTOMER_POINTS,
    "visit_plans": VISIT_PLANS,
}

RECOMMENDATIONS = T.StructType(
    [
        T.StructField("product_input", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("cosine_similarity", T.DoubleType()),
        T.StructField("pi_product_name", T.StringType()),
        T.StructField("pi_category", T.StringType()),
        T.StructField("pi_subcategory", T.StringType()),
    ]
)
