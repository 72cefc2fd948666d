"""Density clustering (DBSCAN semantics) as DataFrame jobs, cell by cell.

Points lie in cells so small that all points of one cell are neighbours. So a cell with
enough points has only core points, and a cluster is a connected set of cells. Whether two
cells are linked is mostly settled by the boxes around their points: the farthest corners
are near enough, or the nearest ones too far. Where boxes leave it open they are halved, and
pairs of points are listed only between small ones. So a dense region, even if it holds most
points, gives a few rows per cell and no list of its pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.operators import components
from drivelens.operators.ordering import chunked_rank
from drivelens.session import ensure_checkpoint_dir

#: Pairs of points that two boxes may list.
LISTED_PAIRS = 1024

#: After so many halvings a box is thinner than the rounding of a distance.
HALVINGS = 40


def cell_of(vec: str, side: float, halvings: int = 0) -> Column:
    """Which cell of width ``side``, halved so often, holds a point."""
    return F.transform(vec, lambda x: F.floor(x / F.lit(side) * F.lit(2.0 ** halvings)))


def total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def squared_distance(a: str, b: str, dims: int) -> Column:
    return total([(F.col(a)[i] - F.col(b)[i]) * (F.col(a)[i] - F.col(b)[i]) for i in range(dims)])


def around(df: DataFrame, cell: str, per_eps: int, dims: int) -> DataFrame:
    """Each row once for every block of cells, as wide as the neighbourhood, that may hold neighbours."""
    steps = F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=dims)])
    return df.withColumn("step", F.explode(steps)).withColumn(
        "near", F.zip_with(cell, "step", lambda c, s: F.floor(c / F.lit(per_eps)) + s)).drop("step")


def block_of(cell: str, per_eps: int) -> Column:
    return F.transform(cell, lambda c: F.floor(c / F.lit(per_eps)))


def boxes(points: DataFrame, group: str, vec: str, dims: int, side: float, halvings: int) -> DataFrame:
    """(group, cell, part, n, lo, hi): the smallest box around the points of each part of a cell."""
    def corner(pick) -> Column:
        return F.array(*[pick(F.col(vec)[i]) for i in range(dims)])

    return points.groupBy(group, "cell", cell_of(vec, side, halvings).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), corner(F.min).alias("lo"), corner(F.max).alias("hi"))


def _side(df: DataFrame, group: str, name: str) -> DataFrame:
    return df.select(F.col(group), *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != group])


def _open_pairs(pairs: DataFrame, dims: int, eps: float) -> DataFrame:
    """Pairs of boxes that may hold neighbours; ``sure`` where all their points are."""
    gaps = [F.greatest(F.lit(0.0), F.col("b_lo")[i] - F.col("a_hi")[i], F.col("a_lo")[i] - F.col("b_hi")[i]) for i in range(dims)]
    spans = [F.greatest(F.col("b_hi")[i] - F.col("a_lo")[i], F.col("a_hi")[i] - F.col("b_lo")[i]) for i in range(dims)]
    limit = F.lit(eps * eps)
    return pairs.filter(total([g * g for g in gaps]) <= limit).withColumn("sure", total([s * s for s in spans]) <= limit)


def linked_cells(points: DataFrame, group: str, vec: str, dims: int, eps: float) -> DataFrame:
    """(group, a, b): pairs of cells, a < b, that hold neighbouring points. ``points`` has its ``cell``, and is read repeatedly."""
    per_eps = ceil(sqrt(dims))
    side, keys = eps / per_eps, [group, "a_cell", "b_cell"]
    cells = boxes(points, group, vec, dims, side, 0)
    pairs = around(_side(cells, group, "a"), "a_cell", per_eps, dims).join(
        _side(cells, group, "b").withColumn("near", block_of("b_cell", per_eps)), [group, "near"]).filter("a_cell < b_cell")
    links = []
    for halvings in range(1, HALVINGS + 2):
        pairs = _open_pairs(pairs, dims, eps).checkpoint()
        sure = pairs.filter("sure" if halvings <= HALVINGS else "true").select(*keys).distinct()
        pairs = pairs.join(sure, keys, "left_anti").select(*keys, "a_part", "b_part", (F.col("a_n") * F.col("b_n")).alias("listed"))
        few = pairs.filter(F.col("listed") <= LISTED_PAIRS)
        for name in "ab":
            members = points.select(group, F.col("cell").alias(f"{name}_cell"), cell_of(vec, side, halvings - 1).alias(f"{name}_part"),
                                    F.col(vec).alias(name))
            few = few.join(members, [group, f"{name}_cell", f"{name}_part"])
        links += [sure, few.filter(squared_distance("a", "b", dims) <= F.lit(eps * eps)).select(*keys).distinct()]
        pairs = pairs.filter(F.col("listed") > LISTED_PAIRS).drop("listed")
        if pairs.isEmpty():
            break
        halves = boxes(points, group, vec, dims, side, halvings)
        for name in "ab":
            parts = _side(halves, group, name).withColumn("parent", F.transform(f"{name}_part", lambda p: F.floor(p / F.lit(2))))
            pairs = pairs.withColumnRenamed(f"{name}_part", "parent").join(parts, [group, f"{name}_cell", "parent"]).drop("parent")
    return reduce(DataFrame.union, links).toDF(group, "a", "b")


def numbered_cells(points: DataFrame, group: str, vec: str, dims: int, eps: float, members: list[str]) -> DataFrame:
    """(group, cell, cluster): clusters of linked cells, numbered 0, 1, ... by their smallest member."""
    links = linked_cells(points, group, vec, dims, eps)
    found = components.connected_components(links.select(F.struct(group, F.col("a").alias("cell")).alias("a"),
                                                         F.struct(group, F.col("b").alias("cell")).alias("b")))
    first = points.groupBy(group, "cell").agg(F.min(F.struct(*members)).alias("first"))
    cells = first.join(found.select("node.*", F.col("component.cell").alias("root")), [group, "cell"], "left").select(
        group, "cell", F.coalesce("root", "cell").alias("root"), "first").checkpoint()
    roots = cells.groupBy(group, "root").agg(F.min("first").alias("first")).select(
        group, "root", *[F.col(f"first.{m}").alias(f"_k{i}") for i, m in enumerate(members)])
    ordered = chunked_rank(roots, [group], [F.col(f"_k{i}") for i in range(len(members))], ["_k0"], "cluster")
    return cells.join(ordered.select(group, "root", F.col("cluster").cast("int").alias("cluster")), [group, "root"]).select(
        group, "cell", "cluster").checkpoint()


def _celled(points: DataFrame, group: str, vec: str, dims: int, eps: float, members: list[str]) -> DataFrame:
    """The points with their cells, stored once, as vectors computed anew may differ in the last digit."""
    ensure_checkpoint_dir(points.sparkSession)
    return points.select(group, vec, *members, cell_of(vec, eps / ceil(sqrt(dims))).alias("cell")).checkpoint()


def single_link_clusters(points: DataFrame, group: str, vec: str, dims: int, eps: float,
                         members: list[str]) -> DataFrame:
    """DBSCAN with min_samples = 1: components of the eps-neighbour graph, no noise.

    Returns (group, members..., cluster) with clusters numbered by first member.
    """
    rows = _celled(points, group, vec, dims, eps, members)
    return rows.join(numbered_cells(rows, group, vec, dims, eps, members), [group, "cell"]).select(group, *members, "cluster")


def dbscan(points: DataFrame, group: str, vec: str, dims: int, eps: float, min_samples: int,
           members: list[str]) -> DataFrame:
    """DBSCAN per group: core points have at least ``min_samples`` points within eps
    (counting themselves and duplicates); clusters are connected core points plus their
    non-core neighbours; other points are noise (-1). Clusters are numbered 0, 1, ... by
    their smallest core member; a border point joins the lowest-numbered adjacent cluster.

    Only cells with fewer than ``min_samples`` points compare their points with others one by one.
    """
    per_eps = ceil(sqrt(dims))
    rows = _celled(points, group, vec, dims, eps, members)
    full = rows.groupBy(group, "cell").count().filter(F.col("count") >= min_samples).select(group, "cell")
    sparse = rows.join(full, [group, "cell"], "left_anti")
    weighted = rows.groupBy(group, "cell", vec).agg(F.count(F.lit(1)).alias("weight")).select(
        group, F.col("cell").alias("b_cell"), F.col(vec).alias("b"), "weight").withColumn("near", block_of("b_cell", per_eps))
    pairs = (around(sparse.select(group, F.struct(*members).alias("a_id"), F.col(vec).alias("a"), "cell"), "cell", per_eps, dims)
             .join(weighted, [group, "near"]).filter(squared_distance("a", "b", dims) <= F.lit(eps * eps))
             .select(group, "a_id", "b_cell", "b", "weight").checkpoint())
    dense = pairs.groupBy(group, "a_id").agg(F.sum("weight").alias("n")).filter(F.col("n") >= min_samples).select(group, "a_id.*")
    core = (rows.join(full, [group, "cell"], "left_semi").unionByName(sparse.join(dense, [group, *members], "left_semi"))
            .select(*rows.columns).checkpoint())
    numbers = numbered_cells(core, group, vec, dims, eps, members)
    inner = core.join(numbers, [group, "cell"]).select(group, *members, "cluster")
    reached = core.select(group, F.col("cell").alias("b_cell"), F.col(vec).alias("b")).distinct().join(
        numbers.withColumnRenamed("cell", "b_cell"), [group, "b_cell"])
    border = pairs.join(reached, [group, "b_cell", "b"]).groupBy(group, "a_id").agg(F.min("cluster").alias("near_cluster")).select(
        group, "a_id.*", "near_cluster")
    return (rows.select(group, *members).join(inner, [group, *members], "left").join(border, [group, *members], "left")
            .select(group, *members, F.coalesce("cluster", "near_cluster", F.lit(-1)).cast("int").alias("cluster")))


def standardize(df: DataFrame, group: str, vec: str, dims: int, out: str = "zvec") -> DataFrame:
    """Z-score each vector position within a group using the population std (0 when it is 0)."""
    stats = df.groupBy(group).agg(
        *[F.avg(F.col(vec)[i]).alias(f"_mu{i}") for i in range(dims)],
        *[F.stddev_pop(F.col(vec)[i]).alias(f"_sd{i}") for i in range(dims)])
    z = [F.when(F.col(f"_sd{i}") > 0, (F.col(vec)[i] - F.col(f"_mu{i}")) / F.col(f"_sd{i}")).otherwise(F.lit(0.0))
         for i in range(dims)]
    return df.join(stats, group).withColumn(out, F.array(*z)).drop(
        *[f"_mu{i}" for i in range(dims)], *[f"_sd{i}" for i in range(dims)])
