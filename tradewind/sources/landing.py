"""Typed tables from CSV extracts in which single rows may be damaged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.sources.tables import csv_reader, normalise_header

#: Columns added to a landed table: what is wrong with a row (null if nothing), and its text.
FAULT, TEXT = "fault", "row_text"


def _typed(text: Column, data_type: T.DataType) -> Column:
    """``text`` as ``data_type``, null where it doesn't fit."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.LongType):
        # whole numbers may look like "123.0"
        number = text.try_cast("decimal(38,9)")
        return F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.cast("string").try_cast("decimal(38,0)").try_cast("bigint")))
    return text.try_cast(data_type)


def land_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV extract in ``schema``, with ``fault`` and ``row_text``; damaged rows stay.

    Headers may have either spelling; columns that the file lacks are null.  ``fault``
    names the columns whose text doesn't fit, or says that the row has too few or too
    many fields.
    """
    reader = csv_reader(spark).option("mode", "PERMISSIVE")
    header = reader.option("inferSchema", False).csv(path).columns
    names = [normalise_header(c) for c in header]
    broken = "_broken"
    fields = T.StructType([T.StructField(n, T.StringType()) for n in [*names, broken]])
    # the rows' text below takes all columns: Spark doesn't see a wrong number of fields when it reads only some
    raw = reader.option("columnNameOfCorruptRecord", broken).option("enforceSchema", True).schema(fields).csv(path)
    columns, faults = [], [F.when(F.col(broken).isNotNull(), F.lit("number of fields"))]
    for field in schema.fields:
        if field.name not in names:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(field.name)
        value = _typed(text, field.dataType)
        columns.append(value.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            faults.append(F.when((F.trim(text) != "") & value.isNull(), F.lit(field.name)))
    found = F.array_compact(F.array(*faults))
    fault = F.when(F.size(found) > 0, F.array_join(found, ", "))
    return raw.select(*columns, fault.alias(FAULT), F.when(fault.isNotNull(), F.coalesce(broken, F.to_json(F.struct(*names)))).alias(TEXT))
