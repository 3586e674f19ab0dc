"""Products to pitch to each customer: never bought, and alike to what it buys.

A product's score for a customer is the sum of its similarities to the customer's
products.  Customers are scored in groups, each against one block of the product list at
a time, so a task holds a bounded number of scores however many customers or products
there are, and only each customer's best products of a block leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import stored

#: Purchases in a group of customers, and scores that a task holds at once.
GROUP_PURCHASES = 200_000
TASK_SCORES = 4_000_000


def bought_products(lines: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs of the lines, whatever the quantity."""
    return lines.where("customer_code is not null and product_code is not null").select("customer_code", "product_code").distinct()


def numbered(products: DataFrame, *order) -> DataFrame:
    """``place`` from 1 of each product; the product list is a small dimension."""
    return products.select("product_code", F.row_number().over(Window.orderBy(*order)).alias("place"))


def first_places(needs: DataFrame, places: DataFrame) -> DataFrame:
    """For each customer of ``needs`` the products in its first ``n`` places."""
    wanted = needs.select("customer_code", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("place"))
    return wanted.join(places, "place")


def _best_of_block(k: int):
    """The ``k`` best products of one block for every customer of one group."""

    def solve(customers: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["customer_code", "product_code", "score"]
        if customers.empty or block.empty:
            return pd.DataFrame(columns=columns)
        block = block.sort_values("product_code")
        codes = block["product_code"].to_numpy()
        known, row = np.unique(np.concatenate(block["alike"].to_list()), return_inverse=True)
        # one row per product that may have been bought; the last is for those like none of the block
        scores = np.zeros((len(known) + 1, len(codes)))
        scores[row, np.repeat(np.arange(len(codes)), block["alike"].str.len())] = np.concatenate(block["scores"].to_list())
        found = []
        step = max(1, TASK_SCORES // (len(codes) * int(customers["bought"].str.len().max())))
        for start in range(0, len(customers), step):
            some = customers.iloc[start : start + step]
            count, bought = some["bought"].str.len().to_numpy(), np.concatenate(some["bought"].to_list())
            place = np.searchsorted(known, bought)
            place[np.append(known, known[:1])[place] != bought] = len(known)
            total = np.add.reduceat(scores[place], np.cumsum(count) - count)
            own, customer = np.isin(bought, codes), np.repeat(np.arange(len(some)), count)
            order = -np.round(total, 9)
            order[customer[own], np.searchsorted(codes, bought[own])] = np.inf
            best = np.argsort(order, axis=1, kind="stable")[:, :k]
            number, rank = np.nonzero(np.take_along_axis(order, best, axis=1) < np.inf)
            column = best[number, rank]
            found.append(pd.DataFrame(dict(zip(columns, (some["customer_code"].to_numpy()[number], codes[column], total[number, column])))))
        return pd.concat(found)

    return solve


def similar_pitches(bought: DataFrame, similarity: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring products that each customer of ``bought`` hasn't bought.

    ``similarity`` has ``product_a``, ``product_b`` and a non-zero ``score`` for each
    pair once; ``products`` lists all products.  Order: the score rounded to 9 places,
    descending, then the code.  Customers that bought everything have no rows.
    """
    customers = stored(bought.groupBy("customer_code").agg(F.collect_set("product_code").alias("bought")), "bought")
    groups = (customers.agg(F.sum(F.size("bought"))).first()[0] or 0) // GROUP_PURCHASES + 1
    places, similarity = stored(numbered(products, "product_code"), "places"), stored(similarity, "similarity")
    listed = max(places.count(), 1)
    width = max(TASK_SCORES // listed, 1)
    a, b = F.col("product_a"), F.col("product_b")
    pairs = [similarity.select(x.alias("product_code"), y.alias("other"), "score") for x, y in ((a, b), (b, a))]
    itself = places.select("product_code", F.col("product_code").alias("other"), F.lit(0.0).alias("score"))
    alike = F.array_sort(F.collect_list(F.struct("other", "score")))
    related = pairs[0].union(pairs[1]).union(itself).groupBy("product_code").agg(alike.alias("a"))
    blocks = related.join(places, "product_code").select(
        "product_code", F.col("a.other").alias("alike"), F.col("a.score").alias("scores"), F.floor((F.col("place") - 1) / width).alias("block")
    )
    every_group = stored(blocks, "blocks").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    every_block = customers.select(
        "*",
        F.pmod(F.hash("customer_code"), F.lit(groups)).alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit((listed - 1) // width).cast("long"))).alias("block"),
    )
    lists = every_block.groupBy("group", "block").cogroup(every_group.groupBy("group", "block")).applyInPandas(
        _best_of_block(k), "customer_code string, product_code long, score double"
    )
    best = Window.partitionBy("customer_code").orderBy(F.round("score", 9).desc(), "product_code")
    return lists.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select("customer_code", "rank", "product_code", "score")


def popular_pitches(bought: DataFrame, popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most buyers that each customer of ``bought`` hasn't bought.

    ``popularity`` has ``product_code`` and ``buyers``; ties go to the lowest code.
    """
    places = numbered(popularity, F.col("buyers").desc(), "product_code")
    needs = bought.groupBy("customer_code").agg((F.count("*") + k).alias("n"))
    lists = first_places(needs, places).join(bought, ["customer_code", "product_code"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_code").orderBy("place")).cast("int")
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_code", "rank", "product_code")


def list_quality(lists: dict[str, DataFrame], new: DataFrame, k: int = 10) -> DataFrame:
    """How many of the ``new`` (customer, product) purchases each method's lists name, by list length.

    Returns ``method``, ``list_length``, ``customers``, ``hits``, ``precision`` (of the
    products listed) and ``recall`` (of the new ones); no rows without new purchases.
    """
    total = new.agg(F.count_distinct("customer_code").alias("customers"), F.count("*").alias("new")).where("new > 0")
    grid = total.withColumn("method", F.explode(F.array(*map(F.lit, lists)))).withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
    bought = new.select("customer_code", "product_code", F.lit(1).alias("hit"))
    counted = None
    for method, listed in lists.items():
        ranks = listed.join(bought, ["customer_code", "product_code"], "left").groupBy("rank")
        part = ranks.agg(F.count("*").alias("listed"), F.count("hit").alias("hit")).withColumn("method", F.lit(method))
        counted = part if counted is None else counted.unionByName(part)
    up_to = Window.partitionBy("method").orderBy("rank")
    hits, listed = (F.coalesce(F.sum(c).over(up_to), F.lit(0)) for c in ("hit", "listed"))
    summed = grid.join(counted, ["method", "rank"], "left").select("*", hits.alias("hits"), listed.alias("all_listed"))
    return summed.select(
        "method",
        F.col("rank").alias("list_length"),
        "customers",
        "hits",
        F.try_divide("hits", "all_listed").alias("precision"),
        (F.col("hits") / F.col("new")).alias("recall"),
    )
