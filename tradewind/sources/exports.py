"""CSV exports read by the dashboards and the route planner.

Exports are headed UTF-8 CSV folders.  Text is always quoted when needed and
quotes are doubled, so names holding commas, quotes, line breaks or Thai
script never shift columns.  Each run replaces the previous export in full by
a new version (see ``versions``), so a run that stops leaves the last complete
export readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.sources.tables import read_csv_table
from tradewind.sources.versions import current_version, new_version


def write_csv_export(df: DataFrame, path: str, order_by: Sequence[str] | None = None, tasks: int | None = None) -> None:
    """Replace the export at ``path`` with ``df`` as headed CSV, sorted by ``order_by`` in ``tasks`` tasks."""
    if order_by and tasks:
        out = df.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
    else:
        out = df.orderBy(*order_by) if order_by else df
    with new_version(df.sparkSession, path) as folder:
        (
            out.write.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("quoteAll", False)
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder)
        )


def write_recommendations(recs: DataFrame, path: str) -> None:
    """The recommendation export, input product first, in rank order."""
    cols = [f.name for f in schemas.RECOMMENDATIONS.fields]
    write_csv_export(recs.select(*cols), path, ["product_input", "rank"])


def read_recommendations(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the recommendation export back with its fixed schema."""
    df = read_csv_table(spark, current_version(spark, path), schemas.RECOMMENDATIONS)
    return df.select(*columns) if columns else df


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule export back: text sides and numbered columns as text, metrics as doubles."""
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(current_version(spark, path))
    metrics = {"antecedent_support", "consequent_support", "support", "confidence", "lift", "leverage", "conviction"}
    return raw.select(*[F.col(c).cast("double").alias(c) if c in metrics else F.col(c) for c in raw.columns])
