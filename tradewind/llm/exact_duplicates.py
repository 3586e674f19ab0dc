"""Exact duplicates: texts that are equal but for their white space.

Texts meet by a 128-bit hash.  Within a hash their whole bytes are compared as
grouping keys, so texts whose hashes collide stay apart.  Copies are merged before
they are shuffled, and groups that hold a notable share of all rows are joined
from a small table, so a text copied any number of times fills no single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.storage import saved

#: Groups of at least this part of all rows, of which there are at most so many, go to every task.
LARGE = 1000


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """128 bits of ``text``."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The group of equal texts of each row of ``docs`` (``doc_id``, ``text``), and whether the row stays.

    Returns ``doc_id``, ``keep_id`` (the group's least id), ``group_size`` (rows),
    ``kept`` and ``text_sha256`` (of the normalised text), a row for each row of
    ``docs``.  Null texts equal empty ones.  Rows that repeat an id and its text are
    one document and are marked alike, as are rows without an id; those stay only
    where no row of their group has an id.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("hash", content_hash(F.col("text")))
    sizes = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    equal = texts.groupBy("hash", "text").agg(*sizes).select("hash", "keep_id", "group_size")
    found = equal.groupBy("hash").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts"))
    groups = saved(found.where("group_size > 1"), "text-groups")
    if not groups.where("texts > 1").isEmpty():  # hashes collide: let the texts themselves be the key
        return exact_duplicates(docs, lambda text: text.cast("binary"))
    large = groups.where(F.col("group_size") * LARGE >= docs.count())
    quick = F.broadcast(large.select("hash", F.struct("keep_id", "group_size").alias("large")))
    rest = groups.join(quick, "hash", "left_anti").select("hash", F.lit(0).cast("long").alias("salt"), F.struct("keep_id", "group_size").alias("small"))
    # rows of large groups need nothing from the second join; the salt spreads them over its tasks
    salt = F.when(F.col("large").isNull(), F.lit(0)).otherwise(F.xxhash64("doc_id").bitwiseOR(F.lit(1)))
    named = texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")).join(quick, "hash", "left")
    joined = named.withColumn("salt", salt).join(rest, ["hash", "salt"], "left")
    alone = F.struct(F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = joined.select("doc_id", F.coalesce("large", "small", alone).alias("group"), "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("group.keep_id"))
    return grouped.select("doc_id", "group.keep_id", "group.group_size", kept.alias("kept"), "text_sha256")
