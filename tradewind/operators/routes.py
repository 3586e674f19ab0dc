"""Visit routes within segments, and the products to pitch at each stop.

Segments hold at most 45 customers, so per-segment work (pair distances, the
visiting order) is bounded whatever the data size.  Distances are planar, in
raw degrees: ``sqrt(dlat^2 + dlon^2)``.

The visiting order is an open path with no depot: start at the lowest
customer code, then repeatedly go to the nearest unvisited member (ties to
the lowest code).  It is built inside the JVM with higher-order functions over
the segment's member list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import planar_distance

SLOTS = 10


def stop_distances(stops: DataFrame) -> DataFrame:
    """Distance between every two members of a segment, ``from < to`` by code."""
    a = stops.select("segment", F.col("customer_code").alias("from_customer"), F.col("latitude").alias("la1"), F.col("longitude").alias("lo1"))
    b = stops.select("segment", F.col("customer_code").alias("to_customer"), F.col("latitude").alias("la2"), F.col("longitude").alias("lo2"))
    pairs = a.join(b, "segment").where(F.col("from_customer") < F.col("to_customer"))
    return pairs.select(
        "segment", "from_customer", "to_customer",
        planar_distance(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2")).alias("distance"),
    )


def sequence_routes(stops: DataFrame) -> DataFrame:
    """Nearest-neighbour visiting order per segment; ``sequence_id`` from 0."""
    members = stops.groupBy("segment").agg(
        F.collect_list(F.struct(F.col("customer_code").alias("c"), F.col("latitude").alias("la"), F.col("longitude").alias("lo"))).alias("m")
    )
    start = F.array_min("m")
    init = F.struct(
        start.alias("cur"),
        F.array(start["c"]).alias("path"),
        F.filter("m", lambda x: x["c"] != start["c"]).alias("rest"),
    )

    def step(acc: Column, _: Column) -> Column:
        cur = acc["cur"]
        nearest = F.array_min(
            F.transform(
                acc["rest"],
                lambda x: F.struct(
                    planar_distance(x["la"], x["lo"], cur["la"], cur["lo"]).alias("d"), x["c"].alias("c"), x["la"].alias("la"), x["lo"].alias("lo")
                ),
            )
        )

        def go(nxt: Column) -> Column:
            return F.struct(
                F.struct(nxt["c"].alias("c"), nxt["la"].alias("la"), nxt["lo"].alias("lo")).alias("cur"),
                F.array_append(acc["path"], nxt["c"]).alias("path"),
                F.filter(acc["rest"], lambda x: x["c"] != nxt["c"]).alias("rest"),
            )

        # an array of one: its element is found once a step, not once for every member left
        return F.transform(F.array(nearest), go)[0]

    steps = F.when(F.size("m") > 1, F.sequence(F.lit(1), F.size("m") - 1)).otherwise(F.array().cast("array<int>"))
    path = F.aggregate(steps, init, step)["path"]
    return members.select("segment", F.posexplode(path).alias("sequence_id", "customer_code")).select(
        "segment", "customer_code", F.col("sequence_id").cast("int").alias("sequence_id")
    )


def route_lengths(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Leg from the previous stop (null at the start) and the route's total length."""
    located = routes.join(stops.select("customer_code", "latitude", "longitude"), "customer_code")
    w = Window.partitionBy("segment").orderBy("sequence_id")
    leg = planar_distance(F.col("latitude"), F.col("longitude"), F.lag("latitude").over(w), F.lag("longitude").over(w))
    legs = located.select("segment", "sequence_id", "customer_code", leg.alias("leg"))
    total = F.coalesce(F.sum("leg").over(Window.partitionBy("segment")), F.lit(0.0))
    return legs.select("segment", "sequence_id", "customer_code", "leg", total.alias("route_length"))


def territory_balance(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per salesman: segment sizes, mean distance to the centre, and route lengths."""
    stops = segments.select("customer_code", "segment").join(customers, "customer_code")
    lengths = route_lengths(sequence_routes(stops), stops).groupBy("segment").agg(F.max("route_length").alias("length"))
    sizes = segments.groupBy("salesman_code", "segment").agg(F.count(F.lit(1)).alias("members"), F.sum("distance").alias("far"))
    return sizes.join(lengths, "segment").groupBy("salesman_code").agg(
        F.sum("members").alias("customers"),
        F.count(F.lit(1)).cast("int").alias("segments"),
        F.min("members").alias("smallest_segment"),
        F.max("members").alias("largest_segment"),
        (F.sum("far") / F.sum("members")).alias("mean_distance"),
        F.sum("length").alias("route_length"),
        F.min("length").alias("shortest_route"),
        F.max("length").alias("longest_route"),
    )


def route_savings(stops: DataFrame, visits: DataFrame) -> DataFrame:
    """What the planned visiting order costs: its daily paths against nearest-neighbour ones.

    A day's stops are the segment's customers with a planned, numbered visit
    by their own salesman, each at its lowest number.  Lengths are summed over
    days; segments without stops have 0.
    """
    planned = visits.where((F.col("plan") == 1) & F.col("seq_no").isNotNull() & F.col("date_plan").isNotNull())
    daily = (
        planned.groupBy("customer_code", "salesman_code", "date_plan")
        .agg(F.min("seq_no").alias("seq_no"))
        .join(stops, ["customer_code", "salesman_code"])
        .select(
            F.struct("segment", "date_plan").alias("segment"), "customer_code", "latitude", "longitude",
            F.struct("seq_no", "customer_code").alias("sequence_id"),
        )
    )

    def length(routes: DataFrame, name: str) -> DataFrame:
        legs = route_lengths(routes, stops)
        return legs.groupBy("segment.segment").agg(
            F.count_distinct("segment.date_plan").alias("days"),
            F.count(F.lit(1)).alias("stops"),
            F.coalesce(F.sum("leg"), F.lit(0.0)).alias(name),
        )

    by_plan = length(daily.select("segment", "customer_code", "sequence_id"), "planned_length")
    by_distance = length(sequence_routes(daily), "nearest_length").select("segment", "nearest_length")
    found = stops.select("segment").distinct().join(by_plan, "segment", "left").join(by_distance, "segment", "left").na.fill(0)
    return found.withColumn("saving", F.round(F.col("planned_length") - F.col("nearest_length"), 6))


def stop_recommendations(stamped: DataFrame, recs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Ten ranked products per stop from its segment's signature product, 0 when absent."""
    per_slot = stamped.select(
        "customer_code", F.col("product_code").alias("_sig"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
    )
    r = recs.select(F.col("product_input").alias("_sig"), (F.col("rank") - 1).alias("slot"), F.col("product_code").alias("product_reco"))
    return per_slot.join(r, ["_sig", "slot"], "left").select(
        "customer_code", F.col("slot").cast("int").alias("slot"), F.coalesce("product_reco", F.lit(0).cast("long")).alias("product_reco")
    )


def route_plan(stops: DataFrame, stamped: DataFrame, routes: DataFrame, recs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Ten rows per customer: location, segment, visit order, signature product and one pitch slot."""
    pitch = stop_recommendations(stamped, recs, slots)
    base = (
        stamped.join(routes.select("customer_code", "sequence_id"), "customer_code")
        .join(stops.select("customer_code", "latitude", "longitude"), "customer_code")
    )
    return base.join(pitch, "customer_code").select(
        "customer_code", "latitude", "longitude", "salesman_code", "segment", "sequence_id",
        "product_code", "product_name", "category", "subcategory", "slot", "product_reco",
    )
