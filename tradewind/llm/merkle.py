"""Merkle manifests: one digest vouches for a data set, and a short proof for each record.

Records form a tree for each part of the data set, in the order of their keys; the
parts' roots form one more tree above them.  Every two neighbouring nodes have a
parent, the SHA-256 of their digests' hex text; a node without a neighbour is hashed
alone.

The built levels are stored as node rows.  A row links to the ancestor up to ten
levels above it and holds the digests of the neighbours on the way there, so a
recursive query climbs from every record to the root in a few steps.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.llm.storage import saved

#: A stored row spans so many levels.
LEVELS = 10
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb (key, digest, tree, parent, beside, folded) AS (
    SELECT key, digest, tree, parent, beside, {fold_found}
    FROM {records}
    UNION ALL
    SELECT c.key, c.digest, c.tree, n.parent, concat(c.beside, n.beside), {fold_climbed}
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT * FROM climb WHERE parent IS NULL
"""
#: Hashes a digest together with the neighbour of each level; a node's place says on which side that one is.
FOLD = """
aggregate(
    transform({row}.beside, (other, level) -> struct(lower(hex(other)) AS other, getbit({row}.place, level) = 1 AS first)),
    {digest},
    (own, next) -> sha2(if(next.first, concat(next.other, own), concat(own, next.other)), 256)
)
"""


def record_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of a record: each field as its byte count, a colon and its text, or ``-`` if null."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(f) for f in fields]), 256)


def numbered(records: DataFrame) -> DataFrame:
    """Adds ``tree`` (the part's number), ``place`` (in the tree, from 0) and ``size`` (of the tree).

    Tasks hold ranges of records in order; the lengths of their runs of one part
    (a row for each, whatever the number of records) give where each run starts.
    """
    ranges = records.repartitionByRange("part", "key").sortWithinPartitions("part", "key", "digest")
    ordered = saved(ranges.withColumn("row", F.monotonically_increasing_id()), "ordered-records")
    task = F.shiftright("row", 33)
    runs = ordered.groupBy("part", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    before = F.sum("n").over(part.orderBy("task")) - F.col("n")
    runs = runs.select(
        F.col("part").alias("run_part"), "task", (F.dense_rank().over(Window.orderBy("part")) - 1).cast("long").alias("tree"),
        (before - F.col("first")).alias("shift"), F.sum("n").over(part).alias("size"),
    )
    placed = ordered.join(F.broadcast(runs), ordered["part"].eqNullSafe(runs["run_part"]) & (task == runs["task"]))
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "run_part", "task", "shift", "part")


def climb_block(block: pa.Table, levels: int) -> pa.Table:
    """Adds ``beside``, each node's neighbours up to the block's top, and the ``top`` digest (in the first row).

    A neighbour that doesn't exist is empty.  Blocks of a larger tree go up by
    ``levels``; a tree of one block ends at its root.
    """
    block = block.sort_by("place")
    level = [d.hex() for d in block["digest"].to_pylist()]
    least = levels if block["size"][0].as_py() > 1 << levels else 0
    beside: list[list[bytes]] = [[] for _ in level]
    height = 0
    while len(level) > 1 or height < least:
        raw = [bytes.fromhex(d) for d in level] + [b""]
        for i, found in enumerate(beside):
            found.append(raw[min((i >> height) ^ 1, len(level))])
        level = [sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
        height += 1
    top = [bytes.fromhex(level[0])] + [None] * (len(beside) - 1)
    return block.append_column("beside", pa.array(beside, pa.list_(pa.binary()))).append_column("top", pa.array(top, pa.binary()))


def stored_levels(nodes: DataFrame, name: str, above: Column, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of ``nodes`` and of every ``levels``-th level above them, and the trees' roots.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``digest``.  ``above`` names the node over a tree's root.
    """
    tiers: list[DataFrame] = []
    block = 1 << levels

    def climb(nodes: pa.Table) -> pa.Table:
        return climb_block(nodes, levels)

    while not tiers or not nodes.isEmpty():
        schema = T.StructType([*nodes.schema.fields, T.StructField("beside", T.ArrayType(T.BinaryType())), T.StructField("top", T.BinaryType())])
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / block)).applyInArrow(climb, schema)

        def node(tier: int, place: Column) -> Column:
            return F.concat_ws("/", F.lit(f"{name}-{tier}"), "tree", place.cast("string"))

        parent = F.when(F.col("size") > block, node(len(tiers) + 1, F.floor(F.col("place") / block))).otherwise(above)
        tiers.append(saved(blocks.withColumns({"node": node(len(tiers), F.col("place")), "parent": parent}), name))
        nodes = tiers[-1].where(F.col("top").isNotNull() & (F.col("size") > block)).select(
            "tree", F.floor(F.col("place") / block).alias("place"), F.ceil(F.col("size") / block).alias("size"), F.col("top").alias("digest")
        )
    roots = [t.where(F.col("top").isNotNull() & (F.col("size") <= block)).select("tree", F.col("top").alias("digest")) for t in tiers]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return tiers, roots[0]


def verify_records(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``records`` and check a second digest of each record against it.

    ``records`` has ``part``, ``key`` (an order within the part), ``digest`` (hex, as
    recorded) and ``found`` (hex, as found later).  Returns, for each record, ``key``,
    ``leaf`` (its digest), ``subroot`` (its part's), ``root``, ``proof_sha256`` (of the
    neighbours' hex digests on its way up), ``folded_root`` (what ``found`` leads to) and
    ``verified`` (whether that is the root).  A null part is a part of its own and comes
    first.  Records that repeat a key are leaves of their own, ordered by digest.
    """
    spark = records.sparkSession
    plain = records.select("part", "key", F.unhex("digest").alias("digest"), F.unhex("found").alias("found"))
    leaves, subroots = stored_levels(
        numbered(saved(plain, "records")), "records", F.concat_ws("/", F.lit("parts-0"), F.lit("0"), F.col("tree").cast("string")), levels
    )
    parts = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(subroots.count()).alias("size"), "digest")
    upper, roots = stored_levels(parts, "parts", F.lit(None).cast("string"), levels)
    nodes = upper[0].select("node", "parent", "place", "beside")
    for tier in leaves[1:] + upper[1:]:
        nodes = nodes.unionByName(tier.select("node", "parent", "place", "beside"))
    top = roots.first()
    root = F.lit(top["digest"].hex() if top else None).cast("string")

    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # a climb has a few rows for each record
    try:
        folds = {"fold_found": FOLD.format(row="r", digest="lower(hex(r.found))"), "fold_climbed": FOLD.format(row="n", digest="c.folded")}
        climbed = saved(spark.sql(CLIMB.format(**folds, records="{records} r", nodes="{nodes}"), records=leaves[0], nodes=nodes), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    named = subroots.select("tree", F.lower(F.hex("digest")).alias("subroot"))
    proof = F.array_join(F.transform("beside", lambda d: F.lower(F.hex(d))), "")
    return climbed.join(F.broadcast(named), "tree").select(  # a row for each part, as above
        "key",
        F.lower(F.hex("digest")).alias("leaf"),
        "subroot",
        root.alias("root"),
        F.sha2(proof, 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
