"""Readers for the nightly extract: invoice lines, customers and visit plans.

Every reader applies a fixed schema; nothing is inferred from the data.  The
extract arrives as Parquet (one file or folder per table) or as headed UTF-8
CSV whose unnamed first column is the row number ``line_id``.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind import schemas

# Header spellings seen in the delivered CSV files, normalised (lower case,
# letters and digits only), mapped to the library's column names.
HEADER_ALIASES = {
    "": "line_id",
    "c0": "line_id",
    "f1": "line_id",
    "unnamed0": "line_id",
    "lineid": "line_id",
    "invoicenumber": "invoice_id",
    "invoiceid": "invoice_id",
    "invoicedate": "invoice_date",
    "customercode": "customer_code",
    "productcode": "product_code",
    "baseqty": "qty",
    "qty": "qty",
    "netamount": "net_amount",
    "discamount": "discount",
    "discount": "discount",
    "unitprice": "unit_price",
    "productnameth": "product_name",
    "productname": "product_name",
    "groupnamelevel1": "category",
    "category": "category",
    "groupnamelevel2": "subcategory",
    "subcategory": "subcategory",
    "extractedat": "extracted_at",
    "dccode": "dc_code",
    "dcname": "dc_name",
    "regionname": "region",
    "region": "region",
    "customername": "customer_name",
    "customertype": "customer_type",
    "districtname": "district_local",
    "districtlocal": "district_local",
    "provincename": "province_local",
    "provincelocal": "province_local",
    "salesmancode": "salesman_code",
    "latitude": "latitude",
    "longitude": "longitude",
    "provincenameeng": "province",
    "province": "province",
    "provinceid": "province_id",
    "districtnameeng": "district",
    "district": "district",
    "districtid": "district_id",
    "companycode": "company_code",
    "dateplan": "date_plan",
    "seqno": "seq_no",
    "plan": "plan",
    "callplan": "call_plan",
    "visitcall": "visit_call",
    "outofpaln": "out_of_plan",
    "outofplan": "out_of_plan",
    "calloutofpaln": "call_out_of_plan",
    "calloutofplan": "call_out_of_plan",
    "newcustomer": "new_customer",
    "callnewcustomer": "call_new_customer",
    "effectivecall": "effective_call",
    "visiminute": "visit_minute",
    "visitminute": "visit_minute",
    "periodtime": "period_time",
    "belongto": "belong_to",
}


def normalise_header(name: str) -> str:
    """Map one header spelling to the library's column name."""
    key = re.sub(r"[^0-9a-z]", "", name.lower())
    if key in HEADER_ALIASES:
        return HEADER_ALIASES[key]
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def csv_reader(spark: SparkSession):
    """A reader of headed UTF-8 CSV with doubled quotes, where names may hold commas and line breaks."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV extract by its header names into ``schema``.

    The file is read as text columns first, headers are normalised, and every
    value is cast to its fixed type; columns the file lacks come back null.
    """
    raw = csv_reader(spark).option("inferSchema", False).csv(path)
    renamed = raw.toDF(*[normalise_header(c) for c in raw.columns])
    cols = []
    for field in schema.fields:
        if field.name in renamed.columns:
            cols.append(_cast_text(F.col(field.name), field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def _cast_text(col, data_type):
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, T.LongType):
        # Integers exported by float-typed columns look like "123.0".
        number = col.try_cast("double")
        return (
            F.when(col.isNull() | (F.trim(col) == ""), F.lit(None).cast("bigint"))
            .when(col.try_cast("bigint").isNotNull(), col.try_cast("bigint"))
            .when(number == F.floor(number), number.try_cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit("not a whole number: "), col)).cast("bigint"))
        )
    if isinstance(data_type, T.TimestampType):
        return F.to_timestamp(col)
    return col.cast(data_type)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one extract table in ``fmt`` with its fixed schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.INVOICE_LINES, fmt)


def read_customer_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.CUSTOMER_MASTER, fmt)


def read_customer_points(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.CUSTOMER_POINTS, fmt)


def read_visit_plans(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.VISIT_PLANS, fmt)


def read_customers(
    spark: SparkSession, master_path: str, points_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Both customer files as one table, tagged ``master`` or ``points``."""
    master = read_table(spark, master_path, schemas.CUSTOMER_MASTER, fmt)
    points = read_table(spark, points_path, schemas.CUSTOMER_POINTS, fmt)
    return master.select(F.lit("master").alias("source"), "*").unionByName(
        points.select(F.lit("points").alias("source"), "*"), allowMissingColumns=True
    ).select(*[f.name for f in schemas.CUSTOMERS.fields])


class Tables:
    """The extract tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(
            self.spark, table_path(self.data_dir, name, self.fmt), schemas.TABLE_SCHEMAS[name], self.fmt
        )

    @property
    def invoice_lines(self) -> DataFrame:
        return self._read("invoice_lines")

    @property
    def customer_master(self) -> DataFrame:
        return self._read("customer_master")

    @property
    def customer_points(self) -> DataFrame:
        return self._read("customer_points")

    @property
    def visit_plans(self) -> DataFrame:
        return self._read("visit_plans")
