"""Classes of similar texts: bucket signatures by bands, verify Jaccard, connect what is similar.

Texts whose signatures agree on a whole band meet in a bucket. Each member of a bucket is first
compared with the few that come first there in different orders, which joins most copies into
classes at the cost of a row per member. Where texts that buckets connect are still in several
classes, all texts outside the largest of these are compared with all others, block by block.
Links that hold on the exact shingle sets are joined into classes by repeatedly hooking neighbours
to their smallest member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.storage import saved
from featurelab.llm.text import mix

#: What :func:`sign_rows` returns for each document. ``text_key`` stands for the set of shingles.
SIGNED = "text_key bigint, bands array<bigint>, grams binary"
#: Orders in which the first member of a bucket meets all others, besides smallest and largest key.
ORDERS = (0x2AAAAAAAAAAAAAAA, 0x5555555555555555, 0x3C3C3C3C3C3C3C3C, 0x43C3C3C3C3C3C3C3)
#: Texts in a block, on average; two blocks are compared in one task.
BLOCK_TEXTS = 400
#: Bits of the map that screens texts before their shingles travel: 2 MB whatever the number of texts.
SCREEN_BITS = 1 << 24
#: Shingles that are counted together when two blocks are compared.
COUNTED_SHINGLES = 8_192


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One bucket number per band of ``rows`` signature entries, for each signature."""
    n, size = signatures.shape
    parts = signatures[:, : size // rows * rows].reshape(n, -1, rows).astype(np.uint64)
    out = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        out = mix(out + parts[:, :, i])
    return out.view(np.int64)


def signed_batch(grams: list[np.ndarray], bands: np.ndarray) -> list[pa.Array]:
    """The columns of ``SIGNED``: sorted 32-bit shingle sets with their bucket numbers.

    Texts without words have an empty set and no bands; they count as copies of each other.
    """
    blobs = [g.tobytes() for g in grams]
    keys = [int.from_bytes(hashlib.blake2b(b, digest_size=8).digest(), "little", signed=True) for b in blobs]
    lists = [list(b) if g.size else [] for g, b in zip(grams, bands, strict=True)]
    return [pa.array(keys, pa.int64()), pa.array(lists, pa.list_(pa.int64())), pa.array(blobs, pa.binary())]


def _jaccard(batches):
    for batch in batches:
        a, b, left, right = batch.columns
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            both = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
            out.append(both / (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([a, b, pa.array(out, pa.float64())], ["a", "b", "similarity"])


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of text keys that meet in a bucket and are worth comparing."""
    members = signed.select("text_key", "bands").where("text_key IS NOT NULL").distinct()
    members = members.select("text_key", F.explode("bands").alias("band"))
    members = members.repartition("band")  # both uses below read this one exchange
    key = F.col("text_key")
    firsts = [F.min(key), F.max(key), *(F.min(key.bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in ORDERS)]
    heads = members.groupBy("band").agg(F.count("*").alias("n"), F.array_distinct(F.array(*firsts)).alias("heads"))
    met = members.join(heads.where("n > 1"), "band").select("text_key", F.explode("heads").alias("head"))
    pair = met.where("text_key <> head").select(F.least("text_key", "head").alias("a"), F.greatest("text_key", "head").alias("b"))
    return pair.distinct()


def screened(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` may be among ``keys``, without a shuffle of the rows.

    The keys set bits of a map of fixed size, which all tasks hold. All rows with a key stay, and of
    the others as many as the share of bits that are set; so an exact join should follow.
    """
    place = f"pmod(xxhash64({column}), {SCREEN_BITS}L)"
    bits = keys.selectExpr(f"shiftright({place}, 6) AS __word", f"shiftleft(1L, CAST({place} & 63 AS INT)) AS bit")
    bits = bits.groupBy("__word").agg(F.bit_or("bit").alias("__bits"))
    found = rows.withColumn("__word", F.expr(f"shiftright({place}, 6)")).join(F.broadcast(bits), "__word")
    return found.where(f"getbit(__bits, CAST({place} & 63 AS INT)) = 1").select(rows.columns)


def links(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b, similarity)`` of texts whose shingle sets are at least so similar."""
    left = sets.select(F.col("text_key").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("text_key").alias("b"), F.col("grams").alias("right"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return both.mapInArrow(_jaccard, "a bigint, b bigint, similarity double").where(F.col("similarity") >= similarity)


def _shared(grams: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``rows`` shares with each of ``columns``."""
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, item, seen = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    common = np.cumsum(seen > 1) - 1
    owner, item = owner[seen[item] > 1], common[item[seen[item] > 1]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    total = np.zeros((len(rows), len(columns)), np.float32)
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, COUNTED_SHINGLES):
        first, last = np.searchsorted(item, [low, low + COUNTED_SHINGLES])
        held = np.zeros((len(grams), COUNTED_SHINGLES), np.float32)
        held[owner[first:last], item[first:last] - low] = 1
        total += held[rows] @ held[columns].T
    return total


def _compare(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Which classes have a link between two blocks, or within one."""

    def run(cell):
        block, root = cell["block"].to_numpy(), cell["root"].to_numpy()
        rows, columns = (np.flatnonzero(block == cell[side][0].as_py()) for side in ("lower", "upper"))
        grams = [np.frombuffer(g.as_buffer(), np.uint32) for g in cell["grams"]]
        both = _shared(grams, rows, columns)
        size = np.array([len(g) for g in grams])
        alike = both >= similarity * (size[rows][:, None] + size[columns] - both.astype(np.float64))
        i, j = np.nonzero(alike & (root[rows][:, None] != root[columns]))
        found = np.unique(np.sort(np.stack((root[rows[i]], root[columns[j]]), axis=1), axis=1), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return run


def links_between_classes(sets: DataFrame, pairs: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of classes that have a link which the compared ``pairs`` don't show.

    Texts that pairs connect, similar or not, form a group. In each group the texts outside its
    largest class are dealt into blocks and meet all blocks of the group. Groups of up to three texts
    are complete already.
    """
    groups = components(pairs).withColumnsRenamed({"node": "text_key", "root": "group"})
    groups = groups.union(groups.select("group", "group").distinct())
    placed = groups.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    placed = saved(placed.withColumn("root", F.coalesce("root", "text_key")), "groups")
    sizes = placed.groupBy("group", "root").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "root"))
    open_ = sizes.groupBy("group").agg(F.sum("n").alias("texts"), largest["root"].alias("main"), largest["n"].alias("settled"))
    open_ = open_.where("texts > 3 and texts > settled")
    blocks = {"loose": F.ceil((F.col("texts") - F.col("settled")) / BLOCK_TEXTS), "fixed": F.ceil(F.col("settled") / BLOCK_TEXTS)}
    dealt = placed.join(open_.withColumns(blocks), "group")
    draw = F.xxhash64("text_key")
    own = F.when(F.col("root") == F.col("main"), F.col("loose") + F.pmod(draw, "fixed")).otherwise(F.pmod(draw, "loose"))
    met = F.when(F.col("root") == F.col("main"), F.col("loose")).otherwise(F.col("loose") + F.col("fixed"))
    dealt = dealt.select("text_key", "group", "root", own.alias("block"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    cells = dealt.select("text_key", "group", "root", "block", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"))
    return cells.join(sets, "text_key").groupBy("group", "lower", "upper").applyInArrow(_compare(similarity), "a bigint, b bigint")


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """For edges ``(a, b)``, each node but the smallest of its component with that smallest node.

    Every pass first points the larger neighbours of a node at its smallest neighbour, then the
    smaller ones; it ends when a pass changes nothing. Each pass is written, so none is repeated.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = both.join(_smallest_neighbour(both), "u").where("v > u")
        large = large.select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        small = large.join(_smallest_neighbour(large), "u")
        hooked = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = saved(hooked.where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def classes(signed: DataFrame, similarity: float) -> DataFrame:
    """The rows of a signed table with ``root``: the text key that stands for the row's class."""
    pairs = saved(candidate_pairs(signed), "pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    # An inner join, as Spark would make a semi-join before the screening.
    sets = screened(signed.select("text_key", "grams"), met, "text_key").join(met, "text_key")
    sets = saved(sets.dropDuplicates(["text_key"]), "sets")
    roots = components(links(sets, pairs, similarity))
    joined = components(links_between_classes(sets, pairs, roots, similarity))
    joined = joined.withColumnsRenamed({"node": "text_root", "root": "class_root"})
    rest = signed.drop("bands", "grams").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    rest = rest.withColumn("text_root", F.coalesce("root", "text_key")).join(joined, "text_root", "left")
    return rest.withColumn("root", F.coalesce("class_root", "text_root")).drop("text_root", "class_root")
