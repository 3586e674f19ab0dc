"""Customer segments, visit routes, the route-plan job and the nightly batch.

Queries that check the per-segment steps use fixed segments (customers
numbered by code within a territory, cut every 45) so each step can be
verified on its own; the route-plan job uses the k-means segments with
capped sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import prep
from tradewind.operators import routes as rt
from tradewind.operators import segments as sg
from tradewind.operators import similarity as sim
from tradewind.plans import recommend, rules
from tradewind.session import export_root, stored
from tradewind.sources.exports import write_csv_export
from tradewind.sources.tables import Tables


def _inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir, fmt)
    return t.customer_points, t.invoice_lines


def _fixed(spark: SparkSession, data_dir: str):
    points, lines = _inputs(spark, data_dir)
    stops = sg.fixed_segments(sg.territory_customers(points, lines))
    return stops, sg.customer_vectors(points, lines), lines


def _stamped(stops: DataFrame, vectors: DataFrame, lines: DataFrame) -> DataFrame:
    profile = sg.segment_profile(stops, vectors)
    return sg.stamp_signatures(stops, sg.signature_products(profile, prep.product_dimension(lines)))


# ---------------------------------------------------------------- territories


def customer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.customer_vectors(*_inputs(spark, data_dir))


def territory_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.territory_sizes(sg.territory_customers(*_inputs(spark, data_dir)))


def territory_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    assignment, _ = sg.territory_kmeans(sg.customer_vectors(*_inputs(spark, data_dir)))
    return assignment.select("salesman_code", "customer_code", F.col("cluster").cast("int").alias("cluster"))


def capped_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = stored(sg.customer_vectors(*_inputs(spark, data_dir)), "vectors")
    return sg.capped_segments(vectors, sg.territory_kmeans(vectors))


# ---------------------------------------------------------------- fixed-segment steps


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    stops, vectors, _ = _fixed(spark, data_dir)
    return sg.segment_profile(stops, vectors)


def segment_signature_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stamped(*_fixed(spark, data_dir))


def stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    stops, _, _ = _fixed(spark, data_dir)
    return rt.stop_distances(stops)


def segment_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    stops, _, _ = _fixed(spark, data_dir)
    return rt.sequence_routes(stops)


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    stops, _, _ = _fixed(spark, data_dir)
    return rt.route_lengths(rt.sequence_routes(stops), stops)


def territory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per salesman, how evenly capped segments split the territory."""
    points, lines = _inputs(spark, data_dir)
    vectors = stored(sg.customer_vectors(points, lines), "vectors")
    segments = stored(sg.capped_segments(vectors, sg.territory_kmeans(vectors)), "segments")
    return rt.territory_balance(segments, sg.territory_customers(points, lines))


def route_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the length of the planned daily visiting orders against nearest-neighbour ones."""
    stops, _, _ = _fixed(spark, data_dir)
    return rt.route_savings(stops, Tables(spark, data_dir).visit_plans)


def stop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    stops, vectors, lines = _fixed(spark, data_dir)
    return rt.stop_recommendations(_stamped(stops, vectors, lines), sim.recommendations(lines, recommend.TOP_K))



def build_route_plan(points: DataFrame, lines: DataFrame, recs: DataFrame) -> DataFrame:
    """Capped k-means segments, nearest-neighbour routes and ten pitch slots per stop."""
    customers = sg.territory_customers(points, lines)
    vectors = stored(sg.customer_vectors(points, lines), "vectors")
    segments = stored(sg.capped_segments(vectors, sg.territory_kmeans(vectors)), "segments")
    stops = segments.select("customer_code", "segment").join(customers, "customer_code")
    stamped = _stamped(stops, vectors, lines)
    routes = rt.sequence_routes(stops)
    return rt.route_plan(stops, stamped, routes, recs)


def route_plan_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, recs: DataFrame | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Build the route plan and replace the route-plan export; ``fmt`` is the extract's format."""
    points, lines = _inputs(spark, data_dir, fmt)
    if recs is None:
        recs = sim.recommendations(lines, recommend.TOP_K)
    plan = build_route_plan(points, lines, recs).persist()
    write_csv_export(plan, os.path.join(out_dir or export_root(spark), "route_plan"), ["customer_code", "slot"])
    return plan


def nightly_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rules, then recommendations, then the route plan built from those recommendations.

    Each stage writes its export in full; any failure stops the run, and
    the route plan only ever uses recommendations built in the same run.
    ``fmt`` is the format of the extract, ``parquet`` or ``csv``.
    """
    out = out_dir or export_root(spark)
    rules.nightly_rules_job(spark, data_dir, out, fmt=fmt)
    recs = recommend.recommender_job(spark, data_dir, out, fmt)
    return route_plan_job(spark, data_dir, out, recs, fmt)
