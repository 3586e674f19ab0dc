"""Item-to-item recommendation from co-purchase patterns.

``q[v, i]`` is the summed quantity of product ``i`` on invoice ``v``.  The
co-occurrence ``C[i, j] = sum_v q[v, i] * q[v, j]`` (zero diagonal) is kept as
a sparse edge table.  Two products are similar when their rows of ``C`` point
the same way: the score is the cosine between rows, so products that share
companions score high even if never bought together.

Costs: ``C`` is one self-join per invoice (bounded by invoice size), and the
cosine is a self-join of ``C`` on the shared companion, whose size depends on
the product list, not on the number of lines.  Rows are normalised first,
so the second join emits ready products and the partial aggregation before
its shuffle sums them map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.prep import product_dimension
from tradewind.session import tasks_for


def invoice_quantities(lines: DataFrame, item: str = "product_code") -> DataFrame:
    """Summed quantity per (invoice, product); all-null quantities give 0.

    An invoice's lines are in one task, so pairing its products needs no further
    shuffle, and more lines make more tasks, not larger ones.
    """
    return (
        lines.where(F.col(item).isNotNull())
        .select("invoice_id", item, "qty")
        .repartition(tasks_for(lines), "invoice_id")
        .groupBy("invoice_id", F.col(item).alias("product_code"))
        .agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"))
    )


def cooccurrence(q: DataFrame) -> DataFrame:
    """``C[a, b]`` for ``a < b`` where it is non-zero, as ``(product_a, product_b, weight)``."""
    a = q.select("invoice_id", F.col("product_code").alias("product_a"), F.col("qty").alias("qa"))
    b = q.select("invoice_id", F.col("product_code").alias("product_b"), F.col("qty").alias("qb"))
    pairs = a.join(b, "invoice_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.sum(F.col("qa") * F.col("qb")).alias("weight"))
        .where(F.col("weight") != 0)
    )


def _both_directions(c: DataFrame) -> DataFrame:
    """The symmetric matrix as ``(i, k, w)`` edges in both directions."""
    fwd = c.select(F.col("product_a").alias("i"), F.col("product_b").alias("k"), F.col("weight").alias("w"))
    back = c.select(F.col("product_b").alias("i"), F.col("product_a").alias("k"), F.col("weight").alias("w"))
    return fwd.unionByName(back)


def item_similarity(c: DataFrame) -> DataFrame:
    """Cosine between rows of ``C`` for ``a < b`` with a non-zero score.

    Rows of ``C`` that are all zero have no edges, so they score 0 with every
    product and have no row here.
    """
    edges = _both_directions(c)
    norms = edges.groupBy("i").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = edges.join(norms, "i").select("i", "k", (F.col("w") / F.col("norm")).alias("u"))
    left = unit.select(F.col("i").alias("product_a"), "k", F.col("u").alias("ua"))
    right = unit.select(F.col("i").alias("product_b"), "k", F.col("u").alias("ub"))
    dots = left.join(right, "k").where(F.col("product_a") < F.col("product_b"))
    return (
        dots.groupBy("product_a", "product_b")
        .agg(F.sum(F.col("ua") * F.col("ub")).alias("score"))
        .where(F.col("score") != 0)
    )


def top_similar(sim: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring other products for every product.

    Order: score rounded to 9 places descending, then product code.  Products
    without ``k`` positive partners are filled with zero-score products by
    code, then negative ones.  The zero-score candidates come from the
    lowest codes only: a product ``i`` with ``p`` positive and ``z`` non-zero
    partners needs ``k - p`` of them, and among the lowest ``k - p + z + 1``
    codes at most ``z + 1`` are ruled out, so that many suffice.  No product
    pair is ever enumerated beyond that.
    """
    codes = products.select("product_code").distinct()
    scored = sim.select(F.col("product_a").alias("product_input"), F.col("product_b").alias("product_code"), "score")
    scored = scored.unionByName(
        sim.select(F.col("product_b").alias("product_input"), F.col("product_a").alias("product_code"), "score")
    )
    counts = scored.groupBy("product_input").agg(
        F.count(F.lit(1)).alias("_nz"), F.sum(F.when(F.col("score") > 0, 1).otherwise(0)).alias("_pos")
    )
    needy = (
        codes.withColumnRenamed("product_code", "product_input")
        .join(counts, "product_input", "left")
        .select("product_input", F.coalesce("_nz", F.lit(0)).alias("_nz"), F.coalesce("_pos", F.lit(0)).alias("_pos"))
        .where(F.col("_pos") < k)
    )
    # Rank of each code in the product list; the list is a small dimension.
    ranked = codes.withColumn("_r", F.row_number().over(Window.orderBy("product_code")))
    wanted = needy.select(
        "product_input", F.explode(F.sequence(F.lit(1), F.lit(k + 1) - F.col("_pos") + F.col("_nz"))).alias("_r")
    )
    zeros = (
        wanted.join(ranked, "_r")
        .where(F.col("product_code") != F.col("product_input"))
        .join(scored.select("product_input", "product_code"), ["product_input", "product_code"], "left_anti")
        .select("product_input", "product_code", F.lit(0.0).alias("score"))
    )
    candidates = scored.unionByName(zeros)
    w = Window.partitionBy("product_input").orderBy(F.round("score", 9).desc(), F.col("product_code"))
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("product_input", "rank", "product_code", "score")
    )


def recommendations(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` similar products per product with the input product's attributes."""
    q = invoice_quantities(lines)
    sim = item_similarity(cooccurrence(q))
    dims = product_dimension(lines)
    top = top_similar(sim, dims, k)
    pi = dims.select(
        F.col("product_code").alias("product_input"),
        F.col("product_name").alias("pi_product_name"),
        F.col("category").alias("pi_category"),
        F.col("subcategory").alias("pi_subcategory"),
    )
    return top.join(pi, "product_input", "left").select(
        "product_input", "rank", "product_code", F.col("score").alias("cosine_similarity"),
        "pi_product_name", "pi_category", "pi_subcategory",
    )
