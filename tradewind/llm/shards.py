"""Shards of near equal size over fixed virtual slots.

Records are hashed into 4096 slots; a small versioned map says which shard
each slot belongs to.  Rebalancing edits the map and moves whole slots, so
most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tradewind.sources.versions import current_version, new_version

SLOTS = 4096
MAP_COLUMNS = "version int, virtual_slot int, shard int, first_place long"


def virtual_slot(*record: Column) -> Column:
    return F.pmod(F.xxhash64(*record), F.lit(SLOTS)).cast("int")


def assign_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of each slot, so that the shards' total sizes are near equal.

    Without a ``current`` map, the largest slots are placed first, each in the
    smallest shard.  With one, slots only move from the largest to the smallest
    shard while that brings the two closer; slots of shards that no longer
    exist are placed anew.
    """
    placed = {s: shard for s, shard in (current or {}).items() if shard < shards}
    totals = [0] * shards
    for slot, shard in placed.items():
        totals[shard] += sizes.get(slot, 0)
    for slot in sorted(set(range(SLOTS)) - set(placed), key=lambda s: (-sizes.get(s, 0), s)):
        shard = min(range(shards), key=lambda k: (totals[k], k))
        placed[slot] = shard
        totals[shard] += sizes.get(slot, 0)
    while True:
        high, low = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[high] - totals[low]
        # half the gap evens the two out; anything below the gap helps
        movable = [s for s, shard in placed.items() if shard == high and 0 < sizes.get(s, 0) < gap]
        if not movable or gap <= sum(totals) // (1000 * shards):
            return placed
        slot = min(movable, key=lambda s: (abs(sizes[s] - gap / 2), s))
        placed[slot] = low
        totals[high] -= sizes[slot]
        totals[low] += sizes[slot]


def slot_map(records: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map for ``records`` (``virtual_slot``, ``size``).

    ``first_place`` is where a slot's records start within their shard.  The map
    has one row for each of the 4096 slots, whatever the number of records.
    """
    found = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    old = current.collect() if current is not None else []
    placed = assign_slots(
        {r["virtual_slot"]: r["size"] for r in found}, shards, {r["virtual_slot"]: r["shard"] for r in old}
    )
    counts, filled, rows = {r["virtual_slot"]: r["n"] for r in found}, [0] * shards, []
    version = max((r["version"] for r in old), default=0) + 1
    for slot, shard in sorted(placed.items()):
        rows.append((version, slot, shard, filled[shard]))
        filled[shard] += counts.get(slot, 0)
    return records.sparkSession.createDataFrame(rows, MAP_COLUMNS)


def kept_slot_map(records: DataFrame, shards: int, path: str) -> DataFrame:
    """The slot map stored at ``path``, edited for today's ``records`` and stored as its next version.

    Slots stay where the last version has them, but for the few that even out the
    shards' sizes.  A first run places all slots.  A run that stops leaves the last version.
    """
    spark = records.sparkSession
    with new_version(spark, path) as folder:
        try:
            current = spark.read.schema(MAP_COLUMNS).parquet(current_version(spark, path))
        except FileNotFoundError:
            current = None
        slot_map(records, shards, current).write.parquet(folder)
    return spark.read.schema(MAP_COLUMNS).parquet(folder)


def sharded(records: DataFrame, slots: DataFrame, *order: str) -> DataFrame:
    """Adds ``shard`` and ``place`` (from 0 without gaps in each shard) by a slot map.

    Records of a slot are placed by ``order``.  Columns of these names are replaced.
    """
    records = records.drop("shard", "place", "first_place")
    window = Window.partitionBy("virtual_slot").orderBy(*order)
    numbered = records.withColumn("place", F.row_number().over(window) - 1)
    placed = numbered.join(F.broadcast(slots.select("virtual_slot", "shard", "first_place")), "virtual_slot")
    return placed.withColumn("place", F.col("place") + F.col("first_place")).drop("first_place")
