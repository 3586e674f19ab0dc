"""Market-basket mining: baskets, frequent itemsets and association rules.

``N`` is the number of baskets and ``n(X)`` the number containing every item
of ``X``.  Itemsets come from MLlib's parallel FP-growth.  Rules are every
split of a frequent itemset into non-empty antecedent and consequent; as
every subset of a frequent itemset is frequent, both sides' counts are found
by joining back to the itemsets.  Thresholds are compared exactly, on counts
cross-multiplied as decimals, because rules do land exactly on them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from itertools import product

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.prep import product_dimension, scalar_total
from tradewind.session import stored

RULE_METRICS = [
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
]
RULE_COLUMNS = ["antecedents", "consequents", *RULE_METRICS]
ATTRIBUTES = [("names", "product_name"), ("categories", "category"), ("subcategories", "subcategory")]

ITEMSET_SCHEMA = "items array<bigint>, length int, count bigint, support double"


def _dec(x) -> Column:
    """An exact decimal literal for a threshold such as 0.05."""
    return F.lit(Decimal(str(x)))


# ---------------------------------------------------------------- baskets


def invoice_baskets(lines: DataFrame, item: str = "product_code") -> DataFrame:
    """Distinct non-null items per invoice, ascending; quantity is ignored."""
    return (
        lines.where(F.col(item).isNotNull())
        .groupBy("invoice_id")
        .agg(F.array_sort(F.collect_set(F.col(item))).alias("items"))
    )


def net_baskets(lines: DataFrame, item: str = "product_code", min_qty: float = 1.0) -> DataFrame:
    """Items whose summed quantity on the invoice is at least ``min_qty``.

    Returns cancel purchases, and a fractional net such as 0.5 leaves the item
    out; an invoice whose items all cancel keeps an empty basket.
    """
    per_item = (
        lines.where(F.col(item).isNotNull())
        .groupBy("invoice_id", item)
        .agg(F.sum("qty").alias("_q"))
    )
    return per_item.groupBy("invoice_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_q") >= F.lit(min_qty), F.col(item)))).alias("items")
    )


def prune_baskets(baskets: DataFrame, min_size: int = 10, min_item_share: float = 0.05) -> DataFrame:
    """Keep baskets of at least ``min_size`` items, then drop items rare among them.

    An item survives when it is in at least ``min_item_share`` of the kept
    baskets (compared exactly).  Emptied baskets stay, so they still count
    in ``N``.
    """
    kept = stored(baskets.where(F.size("items") >= min_size), "large-baskets")
    m = kept.select(F.count(F.lit(1))).scalar()
    exploded = kept.select(F.explode("items").alias("item"))
    survivors = (
        exploded.groupBy("item")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n").cast("decimal(20,0)") >= _dec(min_item_share) * m.cast("decimal(20,0)"))
        .agg(F.collect_list("item"))
    )
    # items in a given share of baskets are at most the mean basket's size over that share
    return kept.select("invoice_id", F.array_intersect("items", survivors.scalar()).alias("items"))


# ---------------------------------------------------------------- itemsets


def frequent_itemsets(
    baskets: DataFrame, min_support: float, num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """All itemsets in at least ``min_support`` of the baskets, any length.

    Returns ``(itemsets, N)``.  FP-growth rounds its count threshold up in
    floating point, so it mines marginally lower and the exact threshold
    ``n(X) >= min_support * N`` is applied to the counts afterwards.  Baskets and
    itemsets are stored, as each use would otherwise build and mine them again.
    """
    spark = baskets.sparkSession
    baskets = stored(baskets.select("items"), "baskets")
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA), 0
    fp = FPGrowth(itemsCol="items", minSupport=float(min_support) * (1 - 1e-9), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    raw = fp.fit(baskets).freqItemsets
    exact = F.col("freq").cast("decimal(20,0)") >= _dec(min_support) * F.lit(n).cast("decimal(20,0)")
    itemsets = raw.where(exact).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("length"),
        F.col("freq").alias("count"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )
    return stored(itemsets, "itemsets"), n


# ---------------------------------------------------------------- rules


def association_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Every split ``A -> C`` of every frequent itemset of two or more items.

    A bit mask over the sorted items picks the antecedent; the consequent is
    the rest.  ``s(A)`` and ``s(C)`` come from joining both sides back to the
    itemsets.  Conviction is +Infinity at confidence 1.  Keeps the raw counts
    ``n``, ``n_a`` and ``n_c`` for exact threshold checks.
    """
    sets = itemsets.where(F.col("length") >= 2)
    def bit(i: Column) -> Column:
        return F.pow(F.lit(2), i).cast("long")

    masks = F.explode(F.sequence(F.lit(1).cast("long"), bit(F.col("length")) - 2)).alias("_mask")
    splits = sets.select("items", F.col("count").alias("n"), masks).select(
        F.filter("items", lambda x, i: F.col("_mask").bitwiseAND(bit(i)) != 0).alias("antecedents"),
        F.filter("items", lambda x, i: F.col("_mask").bitwiseAND(bit(i)) == 0).alias("consequents"),
        "n",
    )
    lookup = itemsets.select("items", "count")
    with_a = splits.join(
        lookup.withColumnRenamed("items", "antecedents").withColumnRenamed("count", "n_a"), "antecedents"
    )
    with_c = with_a.join(
        lookup.withColumnRenamed("items", "consequents").withColumnRenamed("count", "n_c"), "consequents"
    )
    total = F.lit(float(n_baskets))
    n, n_a, n_c = (F.col(c).cast("double") for c in ("n", "n_a", "n_c"))
    s_a, s_c, s = n_a / total, n_c / total, n / total
    confidence = n / n_a
    return with_c.select(
        "antecedents",
        "consequents",
        s_a.alias("antecedent_support"),
        s_c.alias("consequent_support"),
        s.alias("support"),
        confidence.alias("confidence"),
        (confidence / s_c).alias("lift"),
        (s - s_a * s_c).alias("leverage"),
        F.when(F.col("n") == F.col("n_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - s_c) / (F.lit(1.0) - confidence))
        .alias("conviction"),
        "n",
        "n_a",
        "n_c",
        F.lit(n_baskets).cast("long").alias("n_baskets"),
    )


def filter_rules(
    rules: DataFrame, min_confidence: float, min_lift: float, lift_floor: float | None = 1.0
) -> DataFrame:
    """Rules with confidence and lift at or above the thresholds, compared exactly.

    ``confidence >= c`` is ``n >= c * n_a`` and ``lift >= l`` is
    ``n * N >= l * n_a * n_c``, all in decimals.  Sorted by lift, descending.
    """
    def d(c: str) -> Column:
        return F.col(c).cast("decimal(20,0)")

    keep = (d("n") >= _dec(min_confidence) * d("n_a")) & (
        d("n") * d("n_baskets") >= _dec(min_lift) * d("n_a") * d("n_c")
    )
    if lift_floor is not None:
        keep = keep & (d("n") * d("n_baskets") >= _dec(lift_floor) * d("n_a") * d("n_c"))
    return rules.where(keep).orderBy(F.col("lift").desc(), "antecedents", "consequents")


def threshold_sweep(
    baskets: DataFrame, supports: Sequence[float], confidences: Sequence[float], lifts: Sequence[float]
) -> DataFrame:
    """How many itemsets, rules and products every combination of thresholds leaves.

    Itemsets are mined once, at the lowest support.  Each itemset and rule is then
    counted into all combinations that it satisfies, compared exactly (thresholds
    have up to six decimal places).
    """
    spark = baskets.sparkSession

    def exact(x: Column | float) -> Column:
        return (F.lit(Decimal(str(x))) if isinstance(x, float | int) else x).cast("decimal(12,6)")

    def count(c: str) -> Column:
        return F.col(c).cast("decimal(20,0)")

    itemsets, n = frequent_itemsets(baskets, min(supports))
    combinations = F.array(*[
        F.struct(*[exact(x).alias(name) for x, name in zip(c, ("s", "c", "l"), strict=True)])
        for c in product(supports, confidences, lifts)
    ])
    total = F.lit(n).cast("decimal(20,0)")

    def frequent(found: str) -> Callable[[Column], Column]:
        return lambda t: count(found) >= t["s"] * total

    def strong(t: Column) -> Column:
        confident = count("n") >= t["c"] * count("n_a")
        return frequent("n")(t) & confident & (count("n") * total >= t["l"] * count("n_a") * count("n_c"))

    sets = itemsets.select(F.explode(F.filter(combinations, frequent("count"))).alias("t")).groupBy("t").agg(F.count("*").alias("itemsets"))
    rules = association_rules(itemsets, max(n, 1)).select("*", F.explode(F.filter(combinations, strong)).alias("t"))
    items = rules.select("t", F.explode(F.concat("antecedents", "consequents")).alias("item"))
    counted = spark.range(1).select(F.explode(combinations).alias("t")).distinct()
    for part in (sets, rules.groupBy("t").agg(F.count("*").alias("rules")), items.groupBy("t").agg(F.count_distinct("item").alias("products"))):
        counted = counted.join(part, "t", "left")
    names = {"s": "min_support", "c": "min_confidence", "l": "min_lift"}
    return counted.select(
        *[F.col(f"t.{c}").cast("double").alias(name) for c, name in names.items()],
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("itemsets", "rules", "products")],
    )


def category_affinity(lines: DataFrame) -> DataFrame:
    """For every category, the others on its invoices: how often, and how much more than chance.

    A product's category is that of its latest line.  Invoices with the same set of
    categories are counted first, so the pairs come from few rows.
    """
    sold = lines.where("product_code is not null").select("invoice_id", "product_code")
    categories = sold.join(product_dimension(lines).select("product_code", "category"), "product_code")
    sets = categories.groupBy("invoice_id").agg(F.array_sort(F.collect_set("category")).alias("held"))
    sets = sets.groupBy("held").agg(F.count("*").alias("n"))
    base = sets.select("held", "n", F.explode("held").alias("base_category"))
    pairs = base.select("base_category", "n", F.explode("held").alias("other_category"))
    pairs = pairs.groupBy("base_category", "other_category").agg(F.sum("n").alias("joint_invoices"))
    # an invoice that holds a category holds it together with itself
    alone = pairs.where("base_category = other_category")
    bases = alone.select("base_category", F.col("joint_invoices").alias("base_invoices"))
    others = alone.select("other_category", F.col("joint_invoices").alias("other_invoices"))
    joined = pairs.where("base_category <> other_category").join(bases, "base_category").join(others, "other_category")
    confidence = F.col("joint_invoices") / F.col("base_invoices")
    lift = F.col("joint_invoices").cast("double") * scalar_total(sets, "n") / F.col("base_invoices") / F.col("other_invoices")
    return joined.select(
        "base_category", "other_category", "base_invoices", "joint_invoices", confidence.alias("confidence"), lift.alias("lift")
    )


def rule_trend(rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Support and lift of each rule among the baskets of every month.

    A basket belongs to the month of its invoice's earliest date; undated ones
    to none.  Equal baskets of a month are counted first and then matched once,
    by a set's first item.  Lift is null where a side doesn't occur.
    """
    baskets = (
        lines.groupBy("invoice_id")
        .agg(F.array_sort(F.collect_set("product_code")).alias("items"), F.min("invoice_date").alias("_first"))
        .where((F.size("items") > 0) & F.col("_first").isNotNull())
        .groupBy(F.trunc("_first", "month").alias("month"), "items")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    months = baskets.groupBy("month").agg(F.sum("_n").alias("baskets"))
    calendar = months.agg(F.collect_list(F.struct("month", "baskets"))).scalar()
    both = F.array_sort(F.concat("antecedents", "consequents"))
    sets = rules.select(F.explode(F.array("antecedents", "consequents", both)).alias("_set")).distinct()
    found = (
        baskets.withColumn("_item", F.explode("items"))
        .join(sets.withColumn("_item", F.get("_set", F.lit(0))), "_item")
        .where(F.size(F.array_except("_set", "items")) == 0)
        .groupBy("_set", "month")
        .agg(F.sum("_n").alias("_n"))
    )
    trend = rules.withColumn("_both", both).withColumn("_month", F.explode(calendar)).select("*", "_month.*")
    for side, count in [("antecedents", "n_a"), ("consequents", "n_c"), ("_both", "n")]:
        counts = found.select(F.col("_set").alias(side), "month", F.col("_n").alias(count))
        trend = trend.join(counts, [side, "month"], "left")
    n, n_a, n_c, total = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("n", "n_a", "n_c", "baskets"))
    support = n / total
    return trend.select(
        "antecedents", "consequents", "month", "baskets",
        support.alias("support"),
        F.try_divide(support, (n_a / total) * (n_c / total)).alias("lift"),
    )


def explode_consequents(rules: DataFrame) -> DataFrame:
    """One row per consequent item; metrics stay those of the whole rule."""
    rows = rules.select("*", F.posexplode("consequents").alias("_pos", "consequent"))
    return rows.withColumn("pos", F.col("_pos").cast("int")).drop("_pos")


def enrich_rules(rules: DataFrame, products: DataFrame, totals: DataFrame, total_col: str) -> DataFrame:
    """Attach each item's name, categories and product total, aligned by position.

    Items of both sides are exploded with their positions, looked up in the
    product dimension and totals, and gathered back per rule in position
    order, so ``ant_names[i]`` describes ``antecedents[i]``.
    """
    items = rules.select(
        "antecedents",
        "consequents",
        F.explode(
            F.concat(
                F.transform("antecedents", lambda x, i: F.struct(F.lit("a").alias("side"), i.alias("pos"), x.alias("item"))),
                F.transform("consequents", lambda x, i: F.struct(F.lit("c").alias("side"), i.alias("pos"), x.alias("item"))),
            )
        ).alias("_e"),
    ).select("antecedents", "consequents", "_e.*")
    attrs = products.select(
        F.col("product_code").alias("item"), "product_name", "category", "subcategory"
    ).join(totals.select(F.col("product_code").alias("item"), F.col(total_col).alias("total")), "item", "full")
    looked = items.join(attrs, "item", "left")
    packed = F.struct("side", "pos", "product_name", "category", "subcategory", "total")
    gathered = looked.groupBy("antecedents", "consequents").agg(F.array_sort(F.collect_list(packed)).alias("_g"))
    cols = []
    for side, prefix in (("a", "ant"), ("c", "con")):
        part = F.filter("_g", lambda e: e["side"] == side)
        for suffix, field in ATTRIBUTES:
            cols.append(F.transform(part, lambda e: e[field]).alias(f"{prefix}_{suffix}"))
        cols.append(F.transform(part, lambda e: e["total"]).alias(f"{prefix}_totals"))
    enriched = gathered.select("antecedents", "consequents", *cols)
    return rules.join(enriched, ["antecedents", "consequents"], "inner")


def format_rules(enriched: DataFrame) -> DataFrame:
    """Sides and names as ``', '``-joined text for export; null names render empty."""
    def codes(c: str) -> Column:
        return F.array_join(F.transform(c, lambda x: x.cast("string")), ", ")

    def names(c: str) -> Column:
        return F.array_join(F.transform(c, lambda x: F.coalesce(x, F.lit(""))), ", ")

    return enriched.select(
        codes("antecedents").alias("antecedents_text"),
        codes("consequents").alias("consequents_text"),
        names("ant_names").alias("ant_names_text"),
        names("con_names").alias("con_names_text"),
        "support",
        "confidence",
        "lift",
    )


def rule_categories(enriched: DataFrame, base_category: str | None = None) -> DataFrame:
    """A label per side: its distinct non-null categories in item order.

    With ``base_category``, only rules whose antecedents include an item of
    that category are kept, as the rules dashboard's category parameter does.
    """
    if base_category is not None:
        enriched = enriched.where(F.array_contains("ant_categories", base_category))

    def label(c: str) -> Column:
        cats = F.array_distinct(F.filter(c, lambda x: x.isNotNull()))
        return F.when(F.size(cats) > 0, F.array_join(cats, ", "))

    return enriched.select(
        "antecedents", "consequents", label("ant_categories").alias("ant_label"), label("con_categories").alias("con_label")
    )


def widen(df: DataFrame, list_columns: Sequence[str], width: dict[str, int] | None = None) -> DataFrame:
    """Spread list columns into numbered, null-padded columns ``<name>_<i>``.

    Each list gets as many columns as its longest value (one small aggregate
    finds the widths unless given); the lists themselves are dropped.
    """
    if width is None:
        row = df.agg(*[F.coalesce(F.max(F.size(c)), F.lit(0)).alias(c) for c in list_columns]).first()
        width = {c: int(row[c]) for c in list_columns}
    others = [c for c in df.columns if c not in list_columns]
    cols = [F.col(c) for c in others]
    for c in list_columns:
        cols += [F.get(F.col(c), i).alias(f"{c}_{i}") for i in range(width[c])]
    return df.select(*cols)
