"""Near-duplicate embeddings by an exact metric range join.

Unit vectors are as close as their cosine is high, so similar ones lie within a fixed distance. Each
label's vectors are parted into cells by their nearest pivot. A vector is also a guest in every cell
that holds points within this distance of it, which the triangle inequality tells from its distances
to the pivots. So each cell finds all partners of its own vectors without looking elsewhere.

Large cells are cut into blocks, and a task compares two of them. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.links import components
from featurelab.llm.storage import saved

SIMILARITY = 0.98
#: Vectors for each pivot, and the most pivots of a label: each takes a copy of its guests.
PIVOT_VECTORS, MOST_PIVOTS = 1_024, 16
#: Labels with most vectors that get pivots, which all tasks hold; the others are cut into blocks alone.
PIVOT_LABELS = 1_000
#: Vector components in a block, and cosines computed at once.
BLOCK_VALUES, COSINES = 1 << 22, 1 << 21
#: Room for rounding in the choice of cells; links are decided by the cosine alone.
SLACK = 1e-6
_CELL = ["label", "width", "cell", "left", "right"]


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column, each scaled to length 1 in double precision."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cells_within(rows: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and which cells hold points within ``reach`` of it.

    If ``y`` is nearest to pivot ``j`` and ``x`` to ``i``, the triangle inequality gives
    ``d(x, j) - d(x, i) <= 2 d(x, y)``. In Euclidean space also ``d(x, j)^2 - d(x, i)^2 <=
    2 d(i, j) d(x, y)``, as ``x`` is no closer to ``y`` than to the plane between the pivots.
    """
    distance = np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    home = distance.argmin(axis=1)
    least = distance[np.arange(len(rows)), home][:, None]
    near = (distance - least <= 2 * reach + SLACK) & (distance**2 - least**2 <= 2 * apart[home] * reach + SLACK)
    near[np.arange(len(rows)), home] = True
    return home, near


def _place(pivots: dict[tuple[int, int], np.ndarray], reach: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            label, width = (batch.column(c).to_numpy() for c in ("label", "width"))
            home, cells = np.zeros(len(batch), np.int32), [[0]] * len(batch)
            for group in set(zip(label.tolist(), width.tolist(), strict=True)) & pivots.keys():
                at = np.flatnonzero((label == group[0]) & (width == group[1]))
                home[at], near = cells_within(unit_rows(batch.column("embedding").take(pa.array(at)), group[1]), pivots[group], reach)
                for i, row in zip(at.tolist(), near, strict=True):
                    cells[i] = np.flatnonzero(row)
            columns = [*batch.columns, pa.array(home), pa.array(cells, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "home", "cells"])

    return run


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of linked items; ``root`` holds the smallest item of each one's component."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = (v[apart] for v in (a, b, x, y))
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links of a cell's own vectors with others, and the components that they form."""

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        node, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
        rows = unit_rows(cell["embedding"].combine_chunks(), cell["width"][0].as_py())
        own, others = (np.flatnonzero(cell[side].to_numpy()) for side in ("own", "other"))
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        facing = np.ascontiguousarray(rows[others].T)
        step = max(1, COSINES // max(1, len(others)))
        for at in range(0, len(own), step):
            mine = own[at : at + step]
            i, j = np.nonzero(rows[mine] @ facing >= similarity)
            i, j = mine[i], others[j]
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            join_roots(root, i, j)
        linked = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
        return pa.table({"node": node[linked], "links": links[linked], "root": node[root[linked]]})

    return run


def _pivots(nodes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Some vectors of each large label, at most ``MOST_PIVOTS`` on average."""
    groups = nodes.groupBy("label", "width").agg(F.count("*").alias("n")).where(F.col("n") >= 2 * PIVOT_VECTORS)
    groups = groups.orderBy(F.desc("n"), "label", "width").limit(PIVOT_LABELS)
    share = F.least(F.lit(1 / PIVOT_VECTORS), MOST_PIVOTS / F.col("n"))
    drawn = nodes.join(F.broadcast(groups), ["label", "width"]).where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share * (1 << 30))
    found: dict[tuple[int, int], list] = {}
    for r in drawn.select("label", "width", "embedding").collect():
        found.setdefault((r.label, r.width), []).append(r.embedding)
    return {k: unit_rows(pa.array(v), k[1]) for k, v in found.items() if len(v) > 1}


def linked_nodes(nodes: DataFrame, similarity: float) -> DataFrame:
    """``(node, links, root)`` for vectors with links, once for each place where some were found."""
    reach = float(np.sqrt(2 - 2 * similarity))
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in nodes.schema)}, home int, cells array<int>"
    placed = saved(nodes.mapInArrow(_place(_pivots(nodes), reach), schema), "cells")
    members = placed.withColumn("cell", F.explode("cells")).drop("cells").withColumn("at_home", F.col("cell") == F.col("home"))
    sizes = members.groupBy("label", "width", "cell").agg(F.count_if("at_home").alias("own_rows"), F.count("*").alias("all_rows"))
    lefts, rights = (F.greatest(F.ceil(F.col(n) * F.col("width") / BLOCK_VALUES), F.lit(1)).cast("int") for n in ("own_rows", "all_rows"))
    sizes = sizes.where("own_rows > 0 and all_rows > 1").select("label", "width", "cell", lefts.alias("lefts"), rights.alias("rights"))
    # An own vector is compared with all blocks of the cell, and each member by all blocks of own vectors.
    draw = F.xxhash64("node")
    dealt = members.join(sizes, ["label", "width", "cell"])
    dealt = dealt.withColumns({"own_block": F.pmod(draw, "lefts").cast("int"), "block": F.pmod(draw, "rights").cast("int")})
    as_own = F.transform(F.sequence(F.lit(0), F.col("rights") - 1), lambda right: F.struct(F.col("own_block").alias("left"), right.alias("right")))
    as_other = F.transform(F.sequence(F.lit(0), F.col("lefts") - 1), lambda left: F.struct(left.alias("left"), F.col("block").alias("right")))
    pairs = F.when(F.col("at_home"), F.array_distinct(F.concat(as_own, as_other))).otherwise(as_other)
    dealt = dealt.withColumn("pair", F.explode(pairs)).select(
        "label", "width", "cell", "pair.left", "pair.right", "node", "copies", "embedding",
        (F.col("at_home") & (F.col("pair.left") == F.col("own_block"))).alias("own"), (F.col("pair.right") == F.col("block")).alias("other"),
    )
    return dealt.groupBy(*_CELL).applyInArrow(_compare(similarity), "node bigint, links bigint, root bigint")


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each vector with its links and component: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors with the same label are linked when their cosine in double precision is at least
    ``similarity``. ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks
    the vector that has it.

    A vector without a label, that is null, empty or zero, or that holds a null, NaN or infinity has no
    links, and neither have vectors of different lengths. Repeated rows are linked with each other.
    Rows without an id are never the one that is kept, unless no other in their component has an id;
    then all are kept.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = distinct.withColumn("width", F.size("embedding")).withColumn("node", F.monotonically_increasing_id())
    nodes = saved(distinct, "vectors")

    found = saved(linked_nodes(nodes.drop("first_id"), similarity), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a <> b"))
    placed = nodes.select("node", "label", "embedding", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    ids = placed.groupBy("root").agg(F.min("first_id").alias("component"))
    placed = placed.join(ids, "root").select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component")
    out = rows.join(placed, ["label", "embedding"], "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings of a folder are near copies of each other."""
    return near_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
