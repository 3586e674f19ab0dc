"""Exact order statistics that stay distributed when one group is huge.

Spark's exact ``percentile``/``median`` aggregates merge every distinct value
of a group in one task.  One product holds a tenth of all lines here, so the
library finds exact quantiles by one sort of all groups' values:

1. equal values of a group are counted, which also tames heavy ties;
2. the counted values are dealt into ranges of (group, value), and kept as a table;
3. sums per range tell which range holds a wanted rank, and only that range's values
   of the group are ranked.

Every task holds a range of values, never a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import stored


def exact_quantiles(df: DataFrame, keys: Sequence[str], wanted: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Exact linearly interpolated quantiles per ``keys`` group.

    ``wanted`` maps each result column to its ``(value column, p)``.  The ``p``
    quantile of ``n`` sorted non-null values sits at position ``(n - 1) * p``
    (0-based), interpolating between its two neighbours, so ``p = 0.5`` is the
    median (middle value or mean of the two middle ones).  Keys compare
    null-safe: a null key is a group of its own.  Returns one row per group
    with a value in any of the columns; a quantile of no values is null.
    Without keys there is always one row.  ``df`` is read once, when this is called.
    """
    keys, names = list(keys), list(wanted)
    columns = list(dict.fromkeys(column for column, _ in wanted.values()))
    values = [F.struct(F.lit(j).alias("_j"), F.col(c).cast("double").alias("_v")) for j, c in enumerate(columns)]
    counted = df.select(*keys, F.inline(F.array(*values))).where("_v is not null").groupBy(*keys, "_j", "_v").agg(F.count("*").alias("_c"))
    ranges = stored(counted.repartitionByRange(*keys, "_j", "_v").withColumn("_range", F.spark_partition_id()), "sorted-values")

    # A group has at most a row per range here.
    series = Window.partitionBy(*keys, "_j")
    sums = ranges.groupBy(*keys, "_j", "_range").agg(F.sum("_c").alias("_n"))
    upto = F.sum("_n").over(series.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = sums.withColumns({"_before": upto - F.col("_n"), "_all": F.sum("_n").over(series)})
    ranks = []
    for i, name in enumerate(names):
        column, p = wanted[name]
        position = (F.col("_all") - 1).cast("double") * F.lit(float(p))
        first = F.floor(position).cast("long") + 1
        second = F.least(first + 1, F.col("_all"))
        rank = F.struct(F.lit(i).alias("_i"), first.alias("_first"), second.alias("_second"), (position - F.floor(position)).alias("_part"))
        here = (F.col("_j") == columns.index(column)) & (F.col("_before") < second) & (F.col("_before") + F.col("_n") >= first)
        ranks.append(F.when(here, rank))
    holding = sums.select(*keys, "_j", "_range", "_before", F.array_compact(F.array(*ranks)).alias("_ranks")).where(F.size("_ranks") > 0)

    near = join_null_safe(ranges, holding, [*keys, "_j", "_range"], "inner")
    order = Window.partitionBy(*keys, "_j", "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_to", F.col("_before") + F.sum("_c").over(order)).select("*", F.inline("_ranks"))

    def at(rank: str) -> Column:
        return F.max(F.when(F.col(rank).between(F.col("_to") - F.col("_c") + 1, F.col("_to")), F.col("_v")))

    pairs = ranked.groupBy(*keys, "_i").agg(at("_first").alias("_lower"), at("_second").alias("_upper"), F.first("_part").alias("_part"))
    quantile = F.col("_lower") + F.col("_part") * (F.col("_upper") - F.col("_lower"))
    return pairs.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, quantile)).alias(name) for i, name in enumerate(names)])


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"{prefix}{k}"])
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r{k}") for k in keys], *[c for c in right.columns if c not in keys])
    joined = left.join(r, _null_safe_on(left, r, keys, "_r"), how)
    return joined.drop(*[f"_r{k}" for k in keys])
