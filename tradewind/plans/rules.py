"""Association-rule queries and the two rule-mining jobs.

The nightly job mines plain invoice baskets at support 0.05 and keeps rules
with confidence >= 0.5 and lift >= 2; the large-basket job mines only
wholesale-sized baskets with returns netted out and rare items pruned.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import baskets as mb
from tradewind.operators import prep
from tradewind.session import export_root, shared_dir
from tradewind.sources.exports import write_csv_export
from tradewind.sources.tables import Tables, read_invoice_lines, table_path

NIGHTLY_SUPPORT, NIGHTLY_CONFIDENCE, NIGHTLY_LIFT = 0.05, 0.5, 2.0
LARGE_SUPPORT, LARGE_MIN_ITEMS, LARGE_ITEM_SHARE = 0.03, 10, 0.05

ENRICHED_LISTS = [
    "ant_names", "ant_categories", "ant_subcategories", "ant_totals",
    "con_names", "con_categories", "con_subcategories", "con_totals",
]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).invoice_lines


def _public(rules: DataFrame) -> DataFrame:
    return rules.select(*mb.RULE_COLUMNS)


def mine_rules(
    baskets: DataFrame, support: float, confidence: float | None = None, lift: float | None = None,
    lift_floor: float | None = 1.0,
) -> DataFrame:
    """Frequent itemsets, every split, then the thresholds when given."""
    itemsets, n = mb.frequent_itemsets(baskets, support)
    if n == 0:
        rules = mb.association_rules(itemsets, 1).limit(0)
    else:
        rules = mb.association_rules(itemsets, n)
    if confidence is None:
        return rules
    return mb.filter_rules(rules, confidence, lift, lift_floor)


def nightly_rules(
    lines: DataFrame, support: float = NIGHTLY_SUPPORT, confidence: float = NIGHTLY_CONFIDENCE, lift: float = NIGHTLY_LIFT
) -> DataFrame:
    return mine_rules(mb.invoice_baskets(lines), support, confidence, lift)


def product_net_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.bround(F.sum("net_amount"), 2).cast("decimal(28,2)").alias("total"))
    )


def product_revenue_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.bround(prep.revenue_sum(), 2).cast("decimal(28,2)").alias("total"))
    )


def enriched_nightly_rules(lines: DataFrame, *thresholds: float) -> DataFrame:
    rules = _public(nightly_rules(lines, *thresholds))
    return mb.enrich_rules(rules, prep.product_dimension(lines), product_net_totals(lines), "total")


# ---------------------------------------------------------------- baskets and itemsets


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.invoice_baskets(_lines(spark, data_dir))


def net_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.net_baskets(_lines(spark, data_dir))


def pruned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.prune_baskets(mb.net_baskets(_lines(spark, data_dir)), LARGE_MIN_ITEMS, LARGE_ITEM_SHARE)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    itemsets, _ = mb.frequent_itemsets(mb.invoice_baskets(_lines(spark, data_dir)), NIGHTLY_SUPPORT)
    return itemsets


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _public(mine_rules(mb.invoice_baskets(_lines(spark, data_dir)), NIGHTLY_SUPPORT))


# ---------------------------------------------------------------- nightly rules


def filtered_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _public(nightly_rules(_lines(spark, data_dir)))


def rule_consequent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.explode_consequents(_public(nightly_rules(_lines(spark, data_dir))))


def rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = mb.explode_consequents(_public(nightly_rules(_lines(spark, data_dir))))
    return rows.select("antecedents", "consequent").distinct()


def enriched_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    e = enriched_nightly_rules(_lines(spark, data_dir))
    return e.select(
        *mb.RULE_COLUMNS, *ENRICHED_LISTS[:4], *ENRICHED_LISTS[4:]
    )


def formatted_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.format_rules(enriched_nightly_rules(_lines(spark, data_dir)))


def rule_categories(spark: SparkSession, data_dir: str, base_category: str | None = None) -> DataFrame:
    """Category labels of the nightly rules, of those from ``base_category`` only where it is given."""
    return mb.rule_categories(enriched_nightly_rules(_lines(spark, data_dir)), base_category)


def wide_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly rules spread into numbered columns, as wide as the longest rule."""
    e = enriched_nightly_rules(_lines(spark, data_dir))
    return mb.widen(e, ["antecedents", "consequents", *ENRICHED_LISTS])


def consequent_rows(enriched: DataFrame) -> DataFrame:
    """One row per rule and consequent item with that item's own attributes."""
    rows = enriched.select("*", F.posexplode("consequents").alias("_pos", "consequent"))
    return rows.select(
        "antecedents", "consequents", "consequent", *mb.RULE_METRICS,
        "ant_names", "ant_categories", "ant_subcategories", "ant_totals",
        F.get("con_names", F.col("_pos")).alias("con_name"),
        F.get("con_categories", F.col("_pos")).alias("con_category"),
        F.get("con_subcategories", F.col("_pos")).alias("con_subcategory"),
        F.get("con_totals", F.col("_pos")).alias("con_total"),
    )


def rules_export_frame(rows: DataFrame, list_columns: list[str]) -> DataFrame:
    """Rule rows flattened for CSV: sides as text plus numbered columns."""
    text = rows.select(
        F.array_join(F.transform("antecedents", lambda x: x.cast("string")), ", ").alias("antecedents_text"),
        F.array_join(F.transform("consequents", lambda x: x.cast("string")), ", ").alias("consequents_text"),
        "*",
    )
    return mb.widen(text, list_columns)


def rule_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support and lift of each nightly rule in every month, to see which associations are seasonal."""
    lines = _lines(spark, data_dir)
    shared_dir(spark)  # the rules are mined once and kept there
    rules = nightly_rules(lines).select("antecedents", "consequents").checkpoint()
    return mb.rule_trend(rules, lines)


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    supports: Sequence[float] = (0.03, 0.05),
    confidences: Sequence[float] = (0.5,),
    lifts: Sequence[float] = (1.5, 2.0),
) -> DataFrame:
    """How many rules each combination of thresholds yields, to choose those of the nightly run."""
    return mb.threshold_sweep(mb.invoice_baskets(_lines(spark, data_dir)), supports, confidences, lifts)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories are bought together with any base category."""
    return mb.category_affinity(_lines(spark, data_dir))


def nightly_rules_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    support: float = NIGHTLY_SUPPORT,
    confidence: float = NIGHTLY_CONFIDENCE,
    lift: float = NIGHTLY_LIFT,
    fmt: str = "parquet",
) -> DataFrame:
    """Mine the nightly rules, write the export one row per consequent item, return the rows.

    ``fmt`` is the format of the extract, ``parquet`` or ``csv``.
    """
    lines = read_invoice_lines(spark, table_path(data_dir, "invoice_lines", fmt), fmt)
    rows = consequent_rows(enriched_nightly_rules(lines, support, confidence, lift)).persist()
    out = os.path.join(out_dir or export_root(spark), "rules")
    export = rules_export_frame(
        rows, ["antecedents", "consequents", "ant_names", "ant_categories", "ant_subcategories", "ant_totals"]
    )
    write_csv_export(export, out, ["antecedents_text", "consequents_text", "consequent"])
    return rows


# ---------------------------------------------------------------- large-basket job


@dataclass(frozen=True)
class LargeBasketConfig:
    """The job's four settings: two thresholds, input and output locations."""

    min_lift: float
    min_confidence: float
    transaction_file_name: str
    output_file_name: str

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> "LargeBasketConfig":
        """Read the JSON config through Spark, so any shared file system works."""
        text = "\n".join(r.value for r in spark.read.text(path).collect())
        raw = json.loads(text)
        return cls(
            min_lift=float(raw["min_lift"]),
            min_confidence=float(raw["min_confidence"]),
            transaction_file_name=str(raw["transaction_file_name"]),
            output_file_name=str(raw["output_file_name"]),
        )


def large_basket_rules(lines: DataFrame, min_confidence: float, min_lift: float) -> DataFrame:
    baskets = mb.prune_baskets(mb.net_baskets(lines), LARGE_MIN_ITEMS, LARGE_ITEM_SHARE)
    rules = _public(mine_rules(baskets, LARGE_SUPPORT, min_confidence, min_lift, lift_floor=1.0))
    return mb.enrich_rules(rules, prep.product_dimension(lines), product_revenue_totals(lines), "total")


def run_large_basket_job(spark: SparkSession, config: LargeBasketConfig) -> DataFrame:
    """Mine wholesale baskets per ``config`` and replace the flat CSV export.

    A transaction file named ``*.csv`` is read as headed CSV, any other as Parquet.
    """
    fmt = "csv" if config.transaction_file_name.lower().rstrip("/").endswith(".csv") else "parquet"
    lines = read_invoice_lines(spark, config.transaction_file_name, fmt)
    rules = large_basket_rules(lines, config.min_confidence, config.min_lift).persist()
    export = rules_export_frame(rules, ["antecedents", "consequents", *ENRICHED_LISTS])
    write_csv_export(export, config.output_file_name, ["antecedents_text", "consequents_text"])
    return rules.select(*mb.RULE_COLUMNS, *ENRICHED_LISTS)


def write_config(spark: SparkSession, config: LargeBasketConfig, path: str) -> None:
    text = json.dumps(asdict(config), indent=4)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def large_basket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The large-basket job with its standard thresholds over ``data_dir``'s lines."""
    root = export_root(spark)
    config = LargeBasketConfig(
        min_lift=2.0,
        min_confidence=0.5,
        transaction_file_name=os.path.join(data_dir, "invoice_lines.parquet"),
        output_file_name=os.path.join(root, "large_basket_rules"),
    )
    config_path = os.path.join(root, "large_basket_config")
    write_config(spark, config, config_path)
    return run_large_basket_job(spark, LargeBasketConfig.from_json(spark, config_path))
