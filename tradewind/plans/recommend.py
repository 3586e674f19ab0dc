"""Recommendation queries and the recommender job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import pitches as pt
from tradewind.operators import prep
from tradewind.operators import similarity as sim
from tradewind.session import export_root, stored
from tradewind.sources.exports import read_recommendations, write_csv_export, write_recommendations
from tradewind.sources.tables import Tables

TOP_K = 10
SOLD_WINDOW = ("2022-05-01", "2022-05-31")


def _lines(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return Tables(spark, data_dir, fmt).invoice_lines


def invoice_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.invoice_quantities(_lines(spark, data_dir))


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.cooccurrence(sim.invoice_quantities(_lines(spark, data_dir)))


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.item_similarity(sim.cooccurrence(sim.invoice_quantities(_lines(spark, data_dir))))


def top_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    scores = sim.item_similarity(sim.cooccurrence(sim.invoice_quantities(lines)))
    products = lines.where(F.col("product_code").isNotNull()).select("product_code")
    return sim.top_similar(scores, products, TOP_K)


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.recommendations(_lines(spark, data_dir), TOP_K)


def recommender_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build the top-10 recommendations and replace the recommendation export; ``fmt`` is the extract's format."""
    recs = sim.recommendations(_lines(spark, data_dir, fmt), TOP_K).persist()
    write_recommendations(recs, os.path.join(out_dir or export_root(spark), "recommendations"))
    return recs


def recommendations_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export, then read it back as its consumers do, with an explicit schema."""
    path = os.path.join(export_root(spark), "recommendations")
    recommender_job(spark, data_dir)
    return read_recommendations(spark, path, ["product_input", "rank", "product_code", "cosine_similarity"])


def sold_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations whose recommended product sold in May 2022."""
    lines = _lines(spark, data_dir)
    recs = sim.recommendations(lines, TOP_K)
    sold = prep.filter_dates(lines, *SOLD_WINDOW).select("product_code")
    return recs.join(sold, "product_code", "left_semi").select(
        "product_input", "rank", "product_code", "cosine_similarity"
    )


def recommendation_table(spark: SparkSession, data_dir: str, product_code: int | None = None) -> DataFrame:
    """The dashboard list for one product; without a code, the best-selling (most lines, ties lowest code)."""
    lines = _lines(spark, data_dir)
    candidates = lines if product_code is None else lines.where(F.col("product_code") == product_code)
    chosen = (
        candidates.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("product_code"))
        .limit(1)
        .select(F.col("product_code").alias("product_input"))
    )
    recs = sim.recommendations(lines, TOP_K).join(chosen, "product_input", "left_semi")
    per_product = recs.groupBy("product_code").agg(F.median("cosine_similarity").alias("median_similarity"))
    dims = prep.product_dimension(lines)
    return (
        per_product.join(dims, "product_code", "left")
        .select("product_code", "product_name", "category", "subcategory", "median_similarity")
        .orderBy("median_similarity", "product_code")
    )


def customer_pitches(t: Tables) -> DataFrame:
    """Ten products for every buying customer's next call, with the customer's salesman."""
    lines, dims = t.invoice_lines, stored(prep.product_dimension(t.invoice_lines), "products")
    customers = prep.first_rows(t.customer_points.select("line_id", "customer_code", "salesman_code"), ["customer_code"])
    bought = pt.bought_products(lines).join(customers, "customer_code", "left_semi")
    similarity = sim.item_similarity(sim.cooccurrence(sim.invoice_quantities(lines)))
    lists = pt.similar_pitches(bought, similarity, dims.select("product_code"), TOP_K)
    named = lists.join(dims, "product_code").join(customers, "customer_code").select(
        "salesman_code", "customer_code", "rank", "product_code", "product_name", "category", "score"
    )
    return stored(named, "customer-pitches")


def customer_pitch_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The customers' pitches, as an export for the salesmen."""
    pitches = customer_pitches(Tables(spark, data_dir, fmt))
    write_csv_export(pitches, os.path.join(out_dir or export_root(spark), "customer_pitches"), ["salesman_code", "customer_code", "rank"])
    return pitches


def recommender_backtest(spark: SparkSession, data_dir: str, split: str = "2022-07-01", end: str = "2022-07-31") -> DataFrame:
    """Whether customers later buy what they would have been recommended before ``split``, beside plain best-sellers."""
    lines = _lines(spark, data_dir).where("customer_code is not null and product_code is not null")
    day = F.col("invoice_date")
    past = lines.where(day < F.lit(split).cast("date"))
    before = stored(pt.bought_products(past), "past-purchases")
    later = pt.bought_products(prep.filter_dates(lines, split, end)).join(before.select("customer_code"), "customer_code", "left_semi")
    new = stored(later.join(before, ["customer_code", "product_code"], "left_anti"), "new-purchases")
    tested = before.join(new, "customer_code", "left_semi")
    popularity = before.groupBy("product_code").agg(F.count("*").alias("buyers"))
    similarity = sim.item_similarity(sim.cooccurrence(sim.invoice_quantities(past)))
    lists = {
        "similar": pt.similar_pitches(tested, similarity, popularity.select("product_code"), TOP_K),
        "popular": pt.popular_pitches(tested, popularity, TOP_K),
    }
    return pt.list_quality(lists, new, TOP_K)
