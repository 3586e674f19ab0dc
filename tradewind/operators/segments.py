"""Salesmen's customer segments: purchase vectors, k-means and capped assignment.

A territory is a salesman's located customers that bought at least one
product.  Each territory of ``n`` customers is split into ``k = ceil(n / 45)``
segments of customers with similar purchase sets:

* ``territory_kmeans`` runs Lloyd's rounds, one task per territory, or as joins
  where a territory doesn't fit one.  A centre is kept as product counts ``S``
  over ``m`` members, so for a 0/1 vector ``x`` the squared distance is
  ``|x| - 2 (x . S) / m + (S . S) / m^2`` and only products a customer
  bought are ever looked at.  Seeds are the ``k`` lowest customer codes; the
  rounds stop when no customer moves, so the result is a fixed point.
* ``capped_segments`` assigns customers to those centres with at most 45 per
  centre at the least total (unsquared) distance: per territory, a
  transportation problem solved exactly by shortest augmenting paths, or by
  rounds of joins where a territory's distances don't fit one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.prep import located_customers
from tradewind.session import shared_dir, stored

CAPACITY = 45

#: Territories with more customer x centre distances are solved by rounds of joins.
ONE_TASK_CELLS = 4_000_000


def territory_customers(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Located customers with at least one line of a product, per salesman."""
    buyers = lines.where(F.col("product_code").isNotNull()).select("customer_code").distinct()
    return located_customers(points).join(buyers, "customer_code", "left_semi").select(
        "salesman_code", "customer_code", "latitude", "longitude"
    )


def customer_vectors(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Long 0/1 purchase vectors: one row per (salesman, customer, product bought)."""
    bought = lines.where(F.col("product_code").isNotNull()).select("customer_code", "product_code").distinct()
    return located_customers(points).select("salesman_code", "customer_code").join(bought, "customer_code").select(
        "salesman_code", "customer_code", "product_code"
    )


def territory_sizes(customers: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Customers per salesman (two or more) and the segments each needs."""
    return (
        customers.groupBy("salesman_code")
        .agg(F.count_distinct("customer_code").alias("customers"))
        .where(F.col("customers") >= 2)
        .select("salesman_code", "customers", F.ceil(F.col("customers") / capacity).cast("int").alias("segments"))
    )


def fixed_segments(customers: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Deterministic segments: customers numbered by code within a territory, cut every ``capacity``."""
    sizes = territory_sizes(customers, capacity).select("salesman_code")
    kept = customers.join(sizes, "salesman_code", "left_semi")
    w = Window.partitionBy("salesman_code").orderBy("customer_code")
    number = F.row_number().over(w) - 1
    return kept.select(
        "salesman_code",
        "customer_code",
        "latitude",
        "longitude",
        F.concat_ws("_", "salesman_code", F.floor(number / capacity).cast("string")).alias("segment"),
    )


def customer_products(vectors: DataFrame) -> DataFrame:
    """One row per customer of ``vectors`` with the array of its ``products``."""
    return vectors.groupBy("salesman_code", "customer_code").agg(F.collect_set("product_code").alias("products"))


def by_size(customers: DataFrame, capacity: int, one_task_cells: int) -> tuple[DataFrame, DataFrame]:
    """Territories whose customer x centre distances fit one task, and the larger ones."""
    sizes = territory_sizes(customers, capacity)
    fits = F.col("customers") * F.col("segments") <= one_task_cells
    return sizes.where(fits).select("salesman_code"), sizes.where(~fits).select("salesman_code")


# ---------------------------------------------------------------- k-means


class Purchases:
    """The purchase vectors of one territory's customers, as places in a list of products.

    Products that a given list lacks have one more place after its last.
    """

    def __init__(self, products: pd.Series, codes: np.ndarray | None = None):
        count = products.str.len().to_numpy()
        bought = np.concatenate(products.to_list())
        self.codes = np.unique(bought) if codes is None else codes
        self.count, self.first = count, np.cumsum(count) - count
        self.place, self.customer = np.searchsorted(self.codes, bought), np.repeat(np.arange(len(count)), count)
        self.place[np.append(self.codes, self.codes[:1])[self.place] != bought] = len(self.codes)

    def shared(self, centre: np.ndarray) -> np.ndarray:
        """``x . S`` of every customer with one centre's product counts."""
        return np.add.reduceat(centre[self.place], self.first)

    def summed(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Product counts of ``k`` clusters; customers numbered ``k`` are in none."""
        size = len(self.codes)
        return np.bincount(cluster[self.customer] * size + self.place, minlength=(k + 1) * size).reshape(-1, size)[:k]


def nearest_clusters(bought: Purchases, sums: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Each customer's nearest centre, ties to the lowest number.

    Compares ``(S.S - 2 m x.S) / m^2`` as whole parts and remainders, so equal distances tie exactly.
    """
    best = np.zeros(len(bought.count), dtype=np.int64)
    for c, (centre, m) in enumerate(zip(sums, members)):
        whole, rest = np.divmod(centre @ centre - 2 * m * bought.shared(centre), m * m)
        if c == 0:
            least, left, square = whole, rest, np.full(len(best), m * m)
            continue
        nearer = (whole < least) | ((whole == least) & (rest * square < left * (m * m)))
        best[nearer], least[nearer], left[nearer], square[nearer] = c, whole[nearer], rest[nearer], m * m
    return best


def _clusters(capacity: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("customer_code", ignore_index=True)
        bought, k = Purchases(pdf["products"]), -(-len(pdf) // capacity)
        cluster = np.minimum(np.arange(len(pdf)), k if k > 1 else 0)
        sums, members = bought.summed(cluster, k), np.bincount(cluster, minlength=k)[:k]
        while True:
            cluster = nearest_clusters(bought, sums, members)
            filled = np.bincount(cluster, minlength=k)
            moved = np.where(filled[:, None] > 0, bought.summed(cluster, k), sums)
            if np.array_equal(moved, sums) and np.array_equal(np.where(filled > 0, filled, members), members):
                break
            sums, members = moved, np.where(filled > 0, filled, members)
        number, place = np.nonzero(sums)
        squares = (sums * sums).sum(1)
        products = pd.DataFrame({"cluster": number, "product_code": bought.codes[place], "s": sums[number, place]})
        centres = pd.concat([pd.DataFrame({"cluster": np.arange(k), "s": members}), products.astype({"product_code": "Int64"})])
        centres = centres.assign(m=members[centres["cluster"]], squares=squares[centres["cluster"]])
        found = pd.concat([pdf[["customer_code"]].assign(cluster=cluster), centres])
        return found.assign(salesman_code=pdf["salesman_code"].iloc[0])[_CLUSTER_COLUMNS].astype(dict.fromkeys(_CLUSTER_COLUMNS[3:], "Int64"))

    return solve


_CLUSTER_SCHEMA = "salesman_code string, customer_code string, cluster int, product_code long, s long, m long, squares long"
_CLUSTER_COLUMNS = [c.split()[0] for c in _CLUSTER_SCHEMA.split(", ")]


def territory_kmeans(
    vectors: DataFrame, capacity: int = CAPACITY, one_task_cells: int = ONE_TASK_CELLS
) -> tuple[DataFrame, DataFrame]:
    """Euclidean k-means on 0/1 purchase vectors in every territory.

    Returns ``(assignment, centres)``: the assignment has
    ``(salesman_code, customer_code, cluster)``; the centres have product
    counts ``s`` over ``m`` members, and a row without a product per centre.
    Each round assigns customers to their nearest centre and recomputes the
    centres.  Distances compare exactly, so every round that moves a centre lowers
    the total and the rounds end once none of the territory's centres changes:
    every customer is nearest its own centre and every centre is its members' mean.
    An emptied centre keeps its last position.

    A territory's rounds run in one task, and territories in parallel.  One with more
    than ``one_task_cells`` customer x centre distances goes through ``kmeans_rounds``,
    with the same result.
    """
    customers = stored(customer_products(vectors), "purchases")
    small, large = by_size(customers, capacity, one_task_cells)
    found = customers.join(small, "salesman_code", "left_semi").groupBy("salesman_code").applyInPandas(_clusters(capacity), _CLUSTER_SCHEMA)
    found = stored(found, "clusters")
    assignment = found.where("customer_code is not null").select("salesman_code", "customer_code", "cluster")
    centres = found.where("customer_code is null").drop("customer_code")
    if large.isEmpty():
        return assignment, centres
    rest = customers.join(large, "salesman_code", "left_semi").select("salesman_code", "customer_code", F.explode("products").alias("product_code"))
    more, far = kmeans_rounds(rest, capacity)
    return assignment.unionByName(more), centres.unionByName(far)


def centre_sizes(centres: DataFrame) -> DataFrame:
    """Members ``m`` and squared norm ``cn = S.S / m^2`` of every centre."""
    norm = F.col("squares") / (F.col("m") * F.col("m"))
    return centres.where(F.col("product_code").isNull()).select("salesman_code", "cluster", "m", norm.alias("cn"))


def _over_square(total: Column, m: Column) -> Column:
    """``total / m^2`` of whole numbers, to 19 decimal places: equal distances are equal numbers."""
    return total.cast("decimal(19,0)") / (m * m).cast("decimal(18,0)")


def nearest_centre(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Each customer's nearest centre, ties to the lowest cluster number.

    Centres compare by ``(S.S - 2 m x.S) / m^2``, which is the squared distance but
    for the customer's own norm.  Only centres that share a product with the customer
    are joined.  The nearest of the others is the territory's shortest one, added as
    one extra candidate per customer.
    """
    m, squares = F.col("m"), F.col("squares")
    shared = (
        vectors.join(centres, ["salesman_code", "product_code"])
        .groupBy("salesman_code", "customer_code", "cluster", "m", "squares")
        .agg(F.sum("s").alias("xs"))
        .select("salesman_code", "customer_code", F.struct(_over_square(squares - 2 * m * F.col("xs"), m).alias("far"), "cluster").alias("_c"))
    )
    alone = F.struct(_over_square(squares, m).alias("far"), "cluster")
    shortest = centres.where(F.col("product_code").isNull()).groupBy("salesman_code").agg(F.min(alone).alias("_c"))
    apart = vectors.where(F.col("product_code").isNull()).join(shortest, "salesman_code").select("salesman_code", "customer_code", "_c")
    nearest = shared.unionByName(apart).groupBy("salesman_code", "customer_code").agg(F.min("_c").alias("_c"))
    return nearest.select("salesman_code", "customer_code", F.col("_c.cluster").alias("cluster"))


def moved_centres(vectors: DataFrame, assignment: DataFrame, centres: DataFrame) -> DataFrame:
    """Centres at their members' mean, and whether each ``changed``; one without members stays as it was."""
    members = vectors.join(assignment, ["salesman_code", "customer_code"]).select(
        "salesman_code", "cluster", "product_code", F.lit(1).alias("_new"), F.lit(0).cast("long").alias("_old")
    )
    before = centres.select("salesman_code", "cluster", "product_code", F.lit(0).alias("_new"), F.col("s").alias("_old"))
    counts = members.unionByName(before).groupBy("salesman_code", "cluster", "product_code").agg(
        F.sum("_new").alias("_new"), F.sum("_old").alias("_old")
    )
    # A centre has at most one row per product of the catalogue.
    centre = Window.partitionBy("salesman_code", "cluster")
    counts = counts.withColumn("s", F.when(F.max("_new").over(centre) > 0, F.col("_new")).otherwise(F.col("_old")))
    counts = counts.withColumn("changed", F.max(F.col("s") != F.col("_old")).over(centre)).where("s > 0")
    product = F.col("product_code").isNotNull()
    m = F.max(F.when(~product, F.col("s"))).over(centre)
    squares = F.sum(F.when(product, F.col("s") * F.col("s"))).over(centre)
    return counts.select(
        "salesman_code", "cluster", "product_code", "s", m.alias("m"), squares.alias("squares"), "changed"
    )


def kmeans_rounds(vectors: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """``territory_kmeans`` as joins, for territories of any size, all of them at once.

    A territory leaves the rounds once none of its centres changes; they go on until
    all have left.  One checkpoint per round keeps the lineage short.
    """
    shared_dir(vectors.sparkSession)
    customers = vectors.groupBy("salesman_code", "customer_code").agg(F.count(F.lit(1)).alias("xn"))
    sizes = territory_sizes(customers, capacity).select("salesman_code", F.col("segments").alias("k"))
    number = F.row_number().over(Window.partitionBy("salesman_code").orderBy("customer_code")) - 1
    customers = customers.join(sizes, "salesman_code").withColumn("_r", number).checkpoint()
    # Each vector has one row without a product: counting those counts customers.
    norms = customers.select("salesman_code", "customer_code", "xn")
    rows = vectors.join(norms, ["salesman_code", "customer_code"])
    rows = rows.unionByName(norms.withColumn("product_code", F.lit(None).cast("long")))
    # Every round multiplies these few rows by centres, so spread them over all tasks, a customer's together.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "customer_code").checkpoint()
    seeds = customers.where((F.col("k") == 1) | (F.col("_r") < F.col("k"))).select(
        "salesman_code", "customer_code", F.least(F.col("_r"), F.col("k") - 1).cast("int").alias("cluster")
    )
    none = seeds.limit(0).select("salesman_code", "cluster", F.lit(0).cast("long").alias("product_code"), F.lit(0).cast("long").alias("s"))
    centres = moved_centres(rows, seeds, none).checkpoint()
    while not centres.where("changed").isEmpty():
        moving = centres.where("changed").select("salesman_code").distinct()
        active = centres.join(moving, "salesman_code", "left_semi")
        settled = centres.join(moving, "salesman_code", "left_anti")
        centres = moved_centres(rows, nearest_centre(rows, active), active).unionByName(settled).checkpoint()
    return nearest_centre(rows, centres), centres.drop("changed")


# ---------------------------------------------------------------- capped assignment


def capped_assignment(cost: np.ndarray, capacity: int) -> np.ndarray:
    """Least-cost assignment of rows to columns with at most ``capacity`` rows per column.

    Rows are inserted one at a time along a shortest augmenting path over
    the columns (Bellman-Ford on column nodes, where moving a row from column
    ``a`` to ``b`` costs ``cost[row, b] - cost[row, a]``), which keeps the
    partial assignment optimal at every step.
    """
    n, k = cost.shape
    if n > capacity * k:
        raise ValueError("not enough capacity")
    assign = np.full(n, -1, dtype=np.int64)
    load = np.zeros(k, dtype=np.int64)
    inf = np.inf
    # Column-to-column move costs through the cheapest row to move; only columns on the last path change.
    w = np.full((k, k), inf)
    via = np.full((k, k), -1, dtype=np.int64)
    touched: list[int] = []
    for i in range(n):
        for a in touched:
            rows = np.nonzero(assign == a)[0]
            delta = cost[rows] - cost[rows, a][:, None]
            best = delta.argmin(axis=0)
            w[a], via[a] = delta[best, np.arange(k)], rows[best]
            w[a, a] = inf
        dist = cost[i].astype(float).copy()
        pred = np.full(k, -1, dtype=np.int64)
        for _ in range(k):
            cand = dist[:, None] + w
            src = cand.argmin(axis=0)
            better = cand[src, np.arange(k)] < dist - 1e-12
            if not better.any():
                break
            dist = np.where(better, cand[src, np.arange(k)], dist)
            pred = np.where(better, src, pred)
        free = np.nonzero(load < capacity)[0]
        target = free[np.argmin(dist[free])]
        col = target
        touched = [col]
        while pred[col] != -1:
            a = pred[col]
            row = via[a, col]
            assign[row] = col
            col = a
            touched.append(col)
        assign[i] = col
        load[target] += 1
    return assign


def _segment_group(capacity: int):
    def solve(pdf: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("customer_code", ignore_index=True)
        named = centres["product_code"].notna()
        heads, counts = centres[~named].sort_values("cluster"), centres[named]
        clusters, m = heads["cluster"].to_numpy(), heads["m"].to_numpy()
        codes, place = np.unique(counts["product_code"].to_numpy(np.int64), return_inverse=True)
        bought = Purchases(pdf["products"], codes)
        sums = np.zeros((len(clusters), len(codes) + 1), dtype=np.int64)
        sums[np.searchsorted(clusters, counts["cluster"]), place] = counts["s"]
        shared = np.column_stack([bought.shared(centre) for centre in sums])
        d2 = bought.count[:, None] - 2.0 * shared / m + heads["squares"].to_numpy() / (m * m)
        cost = np.sqrt(np.maximum(d2, 0.0))
        assign = capped_assignment(cost, capacity)
        salesman = pdf["salesman_code"].iloc[0]
        return pd.DataFrame(
            {
                "salesman_code": salesman,
                "customer_code": pdf["customer_code"],
                "segment": [f"{salesman}_{int(clusters[a])}" for a in assign],
                "distance": cost[np.arange(len(pdf)), assign],
            }
        )

    return solve


def _distance_table(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Unsquared distance from every territory customer to every centre of its territory."""
    sizes = centre_sizes(centres)
    customers = vectors.select("salesman_code", "customer_code").distinct()
    norms = vectors.groupBy("salesman_code", "customer_code").agg(F.count(F.lit(1)).alias("xn"))
    pairs = customers.join(sizes.select("salesman_code", "cluster", "m", "cn"), "salesman_code")
    dots = (
        vectors.join(centres.select("salesman_code", "cluster", "product_code", "s"), ["salesman_code", "product_code"])
        .groupBy("salesman_code", "customer_code", "cluster")
        .agg(F.sum("s").alias("xs"))
    )
    d2 = F.col("xn") - 2.0 * F.coalesce("xs", F.lit(0)) / F.col("m") + F.col("cn")
    return (
        pairs.join(dots, ["salesman_code", "customer_code", "cluster"], "left")
        .join(norms, ["salesman_code", "customer_code"])
        .select("salesman_code", "customer_code", "cluster", d2.alias("d2"))
    )


def greedy_capped_rounds(distances: DataFrame, capacity: int) -> DataFrame:
    """Capacity-capped assignment by distributed rounds, for territories too large for one task.

    Each round, every unassigned customer proposes to its nearest centre that
    still has room, and each centre admits its closest proposers up to its
    remaining room.  Every round admits at least one customer per proposed
    centre, so it ends; the result respects the cap and is where
    ``least_cost_rounds`` starts from.
    """
    d = distances.select(
        "salesman_code", "customer_code", "cluster", F.sqrt(F.greatest(F.col("d2"), F.lit(0.0))).alias("distance")
    )
    d = d.checkpoint()
    assigned = d.limit(0).select("salesman_code", "customer_code", "cluster", "distance")
    while True:
        load = assigned.groupBy("salesman_code", "cluster").agg(F.count(F.lit(1)).alias("_load"))
        open_ = (
            d.select("salesman_code", "cluster").distinct()
            .join(load, ["salesman_code", "cluster"], "left")
            .select("salesman_code", "cluster", (F.lit(capacity) - F.coalesce("_load", F.lit(0))).alias("_room"))
            .where(F.col("_room") > 0)
        )
        waiting = d.join(assigned.select("customer_code"), "customer_code", "left_anti").join(
            open_, ["salesman_code", "cluster"]
        )
        proposals = waiting.groupBy("salesman_code", "customer_code").agg(
            F.min(F.struct("distance", "cluster", "_room")).alias("_p")
        ).select("salesman_code", "customer_code", "_p.*")
        w = Window.partitionBy("salesman_code", "cluster").orderBy("distance", "customer_code")
        admitted = proposals.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= F.col("_room"))
        admitted = admitted.select("salesman_code", "customer_code", "cluster", "distance")
        assigned = assigned.unionByName(admitted).checkpoint()
        if proposals.limit(1).count() == 0:
            break
    return assigned


def improving_moves(pdf: pd.DataFrame) -> pd.DataFrame:
    """Customers of one territory that lower its total distance by moving together.

    Rows are the cheapest move between every two centres (``source``, ``target``,
    ``delta``, ``customer_code``); ``room`` says whether the target can take one more.
    Moves that close a cycle of negative cost leave all loads as they were.  A chain that
    ends at a centre with room counts as a cycle through one more, imagined centre.
    """
    names = np.unique(np.concatenate([pdf["source"], pdf["target"]]))
    spare = len(names)
    cost = np.full((spare + 1, spare + 1), np.inf)
    mover = np.full(cost.shape, -1)
    source, target = np.searchsorted(names, pdf["source"]), np.searchsorted(names, pdf["target"])
    cost[source, target], mover[source, target] = pdf["delta"], np.arange(len(pdf))
    cost[target[pdf["room"].to_numpy(bool)], spare] = 0
    cost[spare, :spare] = 0
    dist, before, cycles = np.zeros(spare + 1), np.full(spare + 1, -1), []
    while not cycles:
        through = dist[:, None] + cost
        best = through.argmin(0)
        found = through[best, np.arange(spare + 1)]
        shorter = found < dist - 1e-9
        if not shorter.any():
            break
        dist, before = np.where(shorter, found, dist), np.where(shorter, best, before)
        seen = np.full(spare + 1, -1)  # any cycle of predecessors has negative cost, and no two share a centre
        for start in range(spare + 1):
            at = start
            while at >= 0 and seen[at] < 0:
                seen[at] = start
                at = before[at]
            if at >= 0 and seen[at] == start:
                cycle, end = [], at
                while not cycle or at != end:
                    cycle.append((before[at], at))
                    at = before[at]
                cycles += cycle
    rows = [mover[a, b] for a, b in cycles if mover[a, b] >= 0]
    return pdf.iloc[rows][["salesman_code", "customer_code", "target"]].rename(columns={"target": "moved_to"})


def least_cost_rounds(distances: DataFrame, capacity: int) -> DataFrame:
    """The least-cost assignment with at most ``capacity`` customers a centre, for territories of any size.

    Starts from ``greedy_capped_rounds``.  Each round finds the cheapest move between
    every two centres by a join, and then the groups of moves that lower the total
    distance, from the few moves of each territory.  Without any the assignment is
    optimal.  ``distances`` has ``salesman_code``, ``customer_code``, ``cluster`` and ``d2``.
    """
    keys = ["salesman_code", "customer_code"]
    table = stored(distances.select(*keys, "cluster", F.sqrt(F.greatest("d2", F.lit(0.0))).alias("distance")), "distances")
    assigned = greedy_capped_rounds(distances, capacity).select(*keys, "cluster", "distance")
    loads = Window.partitionBy("salesman_code", "cluster")
    while True:
        assigned = stored(assigned, "assigned")
        full = assigned.withColumn("n", F.count("*").over(loads)).where(F.col("n") >= capacity)
        full = full.select("salesman_code", F.col("cluster").alias("target"), F.lit(False).alias("room")).distinct()
        own = assigned.select(*keys, F.col("cluster").alias("source"), F.col("distance").alias("own"))
        moves = table.join(own, keys).where("cluster <> source").groupBy("salesman_code", "source", F.col("cluster").alias("target"))
        cheapest = moves.agg(F.min(F.struct((F.col("distance") - F.col("own")).alias("delta"), "customer_code")).alias("m"))
        cheapest = cheapest.select("salesman_code", "source", "target", "m.*").join(full, ["salesman_code", "target"], "left").na.fill(True, ["room"])
        chosen = stored(
            cheapest.groupBy("salesman_code").applyInPandas(improving_moves, "salesman_code string, customer_code string, moved_to int"), "moves"
        )
        if chosen.isEmpty():
            return assigned
        placed = assigned.join(chosen, keys, "left").select(*keys, F.coalesce("moved_to", "cluster").alias("cluster"))
        assigned = placed.join(table, [*keys, "cluster"])


def capped_segments(
    vectors: DataFrame,
    kmeans: tuple[DataFrame, DataFrame],
    capacity: int = CAPACITY,
    one_task_cells: int = ONE_TASK_CELLS,
) -> DataFrame:
    """Each territory's customers assigned to its centres, at most ``capacity`` each.

    A territory's purchases and centres go to one pandas task, which solves the
    transportation problem exactly; territories are solved in parallel.  A
    territory with more than ``one_task_cells`` customer x centre distances
    (``n * k`` values, with ``k = ceil(n / capacity)``) is solved by rounds
    of joins instead (``least_cost_rounds``), at the same least total distance.
    """
    _, centres = kmeans
    customers = stored(customer_products(vectors), "purchases")
    small, large_t = by_size(customers, capacity, one_task_cells)
    schema = "salesman_code string, customer_code string, segment string, distance double"
    exact = (
        customers.join(small, "salesman_code", "left_semi")
        .groupBy("salesman_code")
        .cogroup(centres.join(small, "salesman_code", "left_semi").groupBy("salesman_code"))
        .applyInPandas(_segment_group(capacity), schema)
    )
    if large_t.isEmpty():
        return exact
    far = _distance_table(vectors.join(large_t, "salesman_code", "left_semi"), centres)
    large = least_cost_rounds(far, capacity)
    return exact.unionByName(
        large.select(
            "salesman_code", "customer_code",
            F.concat_ws("_", "salesman_code", F.col("cluster").cast("string")).alias("segment"), "distance",
        )
    )


# ---------------------------------------------------------------- profiles


def segment_profile(segments: DataFrame, vectors: DataFrame) -> DataFrame:
    """Share of each segment's customers buying each product its territory bought."""
    members = segments.groupBy("salesman_code", "segment").agg(F.count(F.lit(1)).alias("members"))
    territory_products = vectors.select("salesman_code", "product_code").distinct()
    buyers = (
        vectors.join(segments.select("customer_code", "segment"), "customer_code")
        .groupBy("segment", "product_code")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    grid = members.join(territory_products, "salesman_code")
    return grid.join(buyers, ["segment", "product_code"], "left").select(
        "segment",
        "product_code",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.col("members").cast("long").alias("members"),
        (F.coalesce("buyers", F.lit(0)) / F.col("members")).alias("share"),
    )


def signature_products(profile: DataFrame, products: DataFrame) -> DataFrame:
    """The product bought by most members of each segment, ties lowest code."""
    best = profile.groupBy("segment").agg(
        F.max(F.struct(F.col("buyers"), (-F.col("product_code")).alias("_neg"))).alias("_b")
    ).select("segment", (-F.col("_b._neg")).alias("product_code"))
    return best.join(products, "product_code", "left").select(
        "segment", "product_code", "product_name", "category", "subcategory"
    )


def stamp_signatures(segments: DataFrame, signatures: DataFrame) -> DataFrame:
    return segments.select("salesman_code", "segment", "customer_code").join(signatures, "segment", "left").select(
        "salesman_code", "segment", "customer_code", "product_code", "product_name", "category", "subcategory"
    )
