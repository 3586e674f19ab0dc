"""Batch jobs: exports replace the previous run in full, and a rerun gives the same exports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.operators.intake import clean_sales
from tradewind.plans import sales as plans
from tradewind.plans import segments
from tradewind.sources.exports import read_recommendations
from tradewind.sources.tables import read_csv_table
from tradewind.sources.versions import current_version, new_version, replace_table


def _rows(spark, path):
    return sorted(spark.read.option("header", True).csv(current_version(spark, path)).collect(), key=str)


def csv_twin(spark, data_dir, names=("invoice_lines", "customer_points")):
    """The folder's tables as headed CSV files."""
    folder = tempfile.mkdtemp(prefix="tw-csv-")
    for name in names:
        table = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
        spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}  # kept
        table.write.options(header=True, escape='"', **spaces).csv(os.path.join(folder, f"{name}.csv"))
    return folder


def test_nightly_batch_gives_identical_exports_from_parquet_and_csv(spark, data_root):
    data_dir, names = os.path.join(data_root, "sf0.001"), ("rules", "recommendations", "route_plan")
    out = tempfile.mkdtemp(prefix="tw-nightly-")
    plan = segments.nightly_batch(spark, data_dir, out)
    first = {name: _rows(spark, os.path.join(out, name)) for name in names}
    again = segments.nightly_batch(spark, csv_twin(spark, data_dir), out, "csv")
    assert first == {name: _rows(spark, os.path.join(out, name)) for name in names}
    assert plan.count() == again.count() == len(first["route_plan"])
    recs = read_recommendations(spark, os.path.join(out, "recommendations"))
    assert recs.schema == schemas.RECOMMENDATIONS
    assert recs.count() == len(first["recommendations"])
    route = read_csv_table(spark, current_version(spark, os.path.join(out, "route_plan")), schemas.CUSTOMER_POINTS)
    assert route.where("customer_code IS NULL").count() == 0


def test_stopped_runs_leave_the_last_complete_export(spark):
    out = tempfile.mkdtemp(prefix="tw-versions-")
    with pytest.raises(FileNotFoundError), new_version(spark, out):
        current_version(spark, out)  # nothing is complete yet
    assert replace_table(spark.range(3), out).count() == 3
    fails = spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        replace_table(fails, out)  # stopped while writing
    with pytest.raises(KeyboardInterrupt), new_version(spark, out) as folder:
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt  # stopped between writing and listing
    kept = spark.read.parquet(current_version(spark, out))
    assert kept.count() == 3
    assert replace_table(kept.union(kept), out).count() == 6  # a table can be made from itself
    assert spark.read.parquet(current_version(spark, out)).count() == 6


def test_large_basket_job_reads_json_config_and_writes_flat_export(spark, data_root):
    import json

    from tradewind.plans import rules

    data_dir = os.path.join(data_root, "sf0.01")
    folder = tempfile.mkdtemp(prefix="tw-large-")
    config_path = os.path.join(folder, "mba_config.json")
    out = os.path.join(folder, "mba_rules")
    with open(config_path, "w", encoding="utf-8") as f:
        json.dump({"min_lift": 2, "min_confidence": 0.5,
                   "transaction_file_name": os.path.join(data_dir, "invoice_lines.parquet"),
                   "output_file_name": out}, f)
    config = rules.LargeBasketConfig.from_json(spark, config_path)
    assert (config.min_lift, config.min_confidence, config.output_file_name) == (2.0, 0.5, out)
    result = rules.run_large_basket_job(spark, config)
    rules.run_large_basket_job(spark, config)
    export = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(current_version(spark, out))
    assert export.count() == result.count()
    longest = result.selectExpr("max(size(antecedents)) AS a").first().a
    assert [c for c in export.columns if c.startswith("antecedents_") and c != "antecedents_text"] == [
        f"antecedents_{i}" for i in range(longest)
    ]
    assert "con_totals_0" in export.columns and "antecedents" not in export.columns


def test_chosen_product_and_base_category(spark, data_root):
    from tradewind.plans import recommend, rules

    data_dir = os.path.join(data_root, "sf0.01")
    recs = recommend.recommendations(spark, data_dir)
    code = recs.selectExpr("max(product_input) AS p").first().p
    listed = {r.product_code for r in recommend.recommendation_table(spark, data_dir, code).collect()}
    assert listed == {r.product_code for r in recs.where(recs.product_input == code).collect()} and listed
    labels = rules.rule_categories(spark, data_dir).collect()
    category = next(r.ant_label for r in labels if r.ant_label).split(", ")[0]
    based = rules.rule_categories(spark, data_dir, category).collect()
    assert sorted(based) == sorted(r for r in labels if category in (r.ant_label or "").split(", ")) and based


def test_sales_intake_from_csv_and_from_its_own_result(spark, data_root):
    data_dir, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="tw-intake-")
    sales = plans.sales_intake_job(spark, data_dir, out)
    rows = sorted(sales.collect(), key=str)
    twin = csv_twin(spark, data_dir, ("invoice_lines", "customer_master"))
    assert sorted(plans.sales_intake_job(spark, twin, out, "csv").collect(), key=str) == rows
    again = clean_sales(sales.drop("known_customer"), spark.read.parquet(f"{data_dir}/customer_master.parquet"))
    assert sorted(again.select(*sales.columns).collect(), key=str) == rows
