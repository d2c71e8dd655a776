"""Ranked lexical search: the highest-scoring documents for each of many queries.

A document is a vector with the impact of each term that queries hold, and a query one with the
terms' weights; the score is their product. Documents are sorted by the length of their vectors and
searched in buckets of similar length, the longest first, whose best scores set the mark for the rest.
A bucket is passed over if by Cauchy-Schwarz not even its longest vector could reach a query's mark.
Inside, only documents with one of the query's heavy terms can reach it; the product over these and
the same inequality for the rest bound each one's score. What survives is scored exactly in integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import documents as read_documents
from featurelab.llm.storage import partitions, saved
from featurelab.llm.text import ALPHANUMERIC, text_chunks, word_hashes, words

BEST = 50
#: Terms of the queries that are searched together; more queries take further passes.
QUERY_TERMS = 1_000_000
#: The share of documents with the longest vectors, which are searched first.
LONGEST = 1 / 16
#: Room for rounding in bounds on scores.
SLACK = 1 + 1e-9
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_VECTOR = "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"


class Queries(NamedTuple):
    """Queries searched together: their distinct terms, and each one's places among these."""

    items: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


class Statistics(NamedTuple):
    """Documents with a term, terms of all documents, and documents that hold each query term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """How much each query term counts, in thousandths; rare ones count more."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.holding], np.int64)

    def impacts(self, counts: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """A term's share in the score of a document of ``n_terms`` that has it ``counts`` times."""
        length = 50 + 50 * n_terms * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 20 * length)


def _hashed_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text of a piece, hashes of its terms, and the index of each text's first term."""
    for first, _, data, offsets in text_chunks(column):
        data = _LOWER[data]
        starts, ends, begin = words(data, offsets, ALPHANUMERIC)
        yield first, word_hashes(data, starts, ends), begin


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, begin in _hashed_terms(batch.column(1)):
            terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(begin[:-1], begin[1:], strict=True)]
            ids = batch.column(0).slice(first, len(terms))
            yield pa.RecordBatch.from_arrays([ids, pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries with their terms, as many at a time as hold about ``QUERY_TERMS``."""
    rows = queries.select(F.col("item_id").cast("bigint"), "text").mapInArrow(_query_terms, "item_id bigint, terms array<bigint>")
    rows = saved(rows.where(F.size("terms") > 0), "queries")
    blocks = (rows.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
    for block in range(blocks):
        terms: dict[int | None, set[int]] = {}
        for item, found in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update(found)
        if terms:
            distinct = np.unique(np.array(list(set().union(*terms.values())), np.int64).view(np.uint64))
            places = [np.searchsorted(distinct, np.array(list(t), np.int64).view(np.uint64)) for t in terms.values()]
            yield Queries(list(terms), distinct, places)


def _count(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each document holds each query term."""

    def run(batches):
        for batch in batches:
            for first, hashes, begin in _hashed_terms(batch.column(1)):
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
                known = terms[place] == hashes
                held, counts = np.unique(text[known] * len(terms) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(held, np.arange(len(begin)) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in ((held % len(terms)).astype(np.int32), counts)]
                ids = batch.column(0).slice(first, len(begin) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(begin)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return run


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column without nulls, and where each row's begin."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _weigh(statistics: Statistics) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors of impacts, with their lengths."""

    def run(batches):
        for batch in batches:
            counts, begin = _flat(batch.column("counts"))
            impacts = statistics.impacts(counts, np.repeat(batch.column("n_terms").to_numpy(), np.diff(begin)))
            squares = np.concatenate(([0.0], np.cumsum(impacts.astype(np.float64) ** 2)))
            length = np.sqrt(np.maximum(squares[begin[1:]] - squares[begin[:-1]], 0))
            impacts = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(impacts.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), batch.column("terms"), impacts], ["doc_id", "length", "terms", "impacts"]
            )

    return run


class Bucket:
    """Vectors of similar length, as the list of documents that hold each term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int) -> None:
        terms, begin = _flat(batch.column("terms"))
        impacts, _ = _flat(batch.column("impacts"))
        self.ids = batch.column("doc_id")
        self.squares = np.bincount(np.repeat(np.arange(len(batch)), np.diff(begin)), impacts.astype(np.float64) ** 2, len(batch))
        self.longest = math.sqrt(self.squares.max(initial=0)) * SLACK
        by_term = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(batch)), np.diff(begin))[by_term]
        self.impacts = impacts[by_term].astype(np.int64)
        self.begin = np.searchsorted(terms[by_term], np.arange(n_terms + 1))

    def survivors(self, terms: np.ndarray, weights: np.ndarray, mark: int) -> np.ndarray:
        """Documents whose score may reach the mark; ``terms`` are ordered by falling weight."""
        rest = np.sqrt(np.append(np.cumsum(weights[::-1].astype(np.float64) ** 2)[::-1], 0))
        if rest[0] * self.longest < mark:
            return np.zeros(0, np.int64)
        # A document with none of the heavy terms cannot reach the mark by the others.
        heavy = int(np.argmax(rest * self.longest < max(mark, 1)))
        score, square = np.zeros((2, len(self.squares)))
        for term, weight in zip(terms[:heavy].tolist(), weights[:heavy].tolist(), strict=True):
            at = slice(self.begin[term], self.begin[term + 1])
            score[self.holders[at]] += weight * self.impacts[at]
            square[self.holders[at]] += self.impacts[at].astype(np.float64) ** 2
        found = np.flatnonzero(square)
        left = np.sqrt(np.maximum(self.squares[found] - square[found], 0) + 1)
        return found[(score[found] + rest[heavy] * left) * SLACK >= mark]

    def scores(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, given in order."""
        total = np.zeros(len(documents), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            at = slice(self.begin[term], self.begin[term + 1])
            holders, impacts = self.holders[at], self.impacts[at]
            if len(holders):
                place = np.minimum(np.searchsorted(holders, documents), len(holders) - 1)
                total += np.where(holders[place] == documents, weight * impacts[place], 0)
        return total


def _best(found: list[np.ndarray], best: int) -> np.ndarray:
    """Of rows ``(score, missing id, id)``, the best by falling score, then by id."""
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))[:best]]


def _search(queries: Queries, weights: np.ndarray, marks: np.ndarray, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a task for each query, of those that reach its mark."""
    order = [p[np.argsort(-weights[p], kind="stable")] for p in queries.places]

    def run(batches):
        mark, top = marks.copy(), [np.zeros((0, 3), np.int64) for _ in order]
        for batch in batches:
            bucket = Bucket(batch, len(queries.terms))
            missing, ids = bucket.ids.is_null().to_numpy(zero_copy_only=False), bucket.ids.fill_null(0).to_numpy()
            for q, terms in enumerate(order):
                documents = bucket.survivors(terms, weights[terms], int(mark[q]))
                if len(documents):
                    score = bucket.scores(documents, terms, weights[terms])
                    high = score >= max(mark[q], 1)
                    new = np.stack((score[high], missing[documents[high]], ids[documents[high]]), axis=1)
                    top[q] = _best([top[q], new], best)
                    if len(top[q]) == best:
                        mark[q] = max(mark[q], top[q][-1, 0])
        rows = np.concatenate([np.zeros((0, 3), np.int64), *top])
        query = np.repeat(np.arange(len(top)), [len(t) for t in top]).astype(np.int32)
        ids = pa.array(rows[:, 2], mask=rows[:, 1].astype(bool))
        yield pa.RecordBatch.from_arrays([pa.array(query), ids, pa.array(rows[:, 0])], ["query", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, best: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= best)


def _search_block(documents: DataFrame, queries: Queries, best: int) -> DataFrame:
    """``(item_id, rank, doc_id, score)`` for queries that are searched together."""
    vectors = saved(documents.mapInArrow(_count(queries.terms), _VECTOR), "vectors")
    n, total = vectors.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holding = np.zeros(len(queries.terms), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    statistics = Statistics(n, max(total or 0, 1), holding)
    weights = statistics.weights()

    held = vectors.where(F.size("terms") > 0).mapInArrow(_weigh(statistics), "doc_id bigint, length double, terms array<int>, impacts array<int>")
    held = held.repartitionByRange(partitions(documents), F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    held = saved(held, "impacts")
    edge = held.approxQuantile("length", [1 - LONGEST], LONGEST / 4)
    long = F.col("length") >= F.lit(edge[0] if edge else 0.0)
    schema = "query int, doc_id bigint, score bigint"
    none = np.zeros(len(queries.items), np.int64)
    first = saved(_ranked(held.where(long).mapInArrow(_search(queries, weights, none, best), schema), best).drop("rank"), "longest")
    marks = none.copy()
    for query, mark in first.groupBy("query").agg(F.min("score"), F.count("*").alias("n")).where(F.col("n") == best).select("query", "min(score)").collect():
        marks[query] = mark
    rest = held.where(~long).mapInArrow(_search(queries, weights, marks, best), schema)
    items = documents.sparkSession.createDataFrame(list(enumerate(queries.items)), "query int, item_id bigint")
    return _ranked(first.union(rest), best).join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z in lower case; each
    counts once in a query. Only scores above 0 are returned, and of equal ones the smaller ``doc_id``
    comes first.

    Null and empty texts hold no terms, and queries without any have no result. Rows of ``queries``
    that share an ``item_id`` are one query. Repeated documents rank one by one, and documents without
    an id come last among equal scores.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    found = [_search_block(rows, block, best) for block in _query_blocks(queries)]
    empty = documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, found, empty) if len(found) != 1 else found[0]


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder that match each of its benchmark texts best."""
    return search(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
