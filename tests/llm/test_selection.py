"""Search, resampling and near vectors against plain versions that look at every row."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from llm_rows import DOCUMENTS, documents, odd_texts, prose

from featurelab.llm import resampling, search, vectors

ITEMS = "item_id bigint, text string, kept string"
VECTORS = "vec_id bigint, embedding array<float>, label int, node string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def _id_order(i: int | None) -> tuple:
    return i is None, i or 0


def _expected_matches(texts, items, best):
    counts = [Counter(_terms(t)) for _, t in texts]
    n, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    holding = Counter(t for c in counts for t in c)
    out = []
    for item, terms in items.items():
        scores = []
        for (i, _), c in zip(texts, counts, strict=True):
            m = 50 + 50 * c.total() * n // total
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in terms & c.keys()}
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), _id_order(i), i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:best], 1) if s < 0]
    return sorted(out, key=lambda r: (_id_order(r[0]), r[1]))


@pytest.mark.parametrize("query_terms", [search.QUERY_TERMS, 20])
def test_search_as_by_scoring_all_documents(spark, monkeypatch, query_terms):
    monkeypatch.setattr(search, "QUERY_TERMS", query_terms)
    texts = odd_texts() + [(100 + i, prose(i % 70, 5 + i % 40, "abcd")) for i in range(300)]
    rows = documents(spark, texts).selectExpr("*", "1 length", "2 terms", "3 query")
    queries = [(1, prose(3, 30, "abcd")), (2, "AB ab, CD! été"), (2, "dab"), (3, None), (4, "..."), (None, "abc " * 40), (5, prose(1, 50)), (5, prose(1, 50))]
    items: dict = {}
    for i, t in queries:
        items.setdefault(i, set()).update(_terms(t))
    found = search.search(rows, spark.createDataFrame([(i, t, "") for i, t in queries], ITEMS), best=7).collect()
    assert sorted(map(tuple, found), key=lambda r: (_id_order(r[0]), r[1])) == _expected_matches(texts, items, 7)


def test_marks_never_drop_a_document_that_reaches_them():
    draw = np.random.default_rng(5)
    held = draw.random((400, 60)) < 0.2
    impacts = held * draw.integers(1, 1_000_000, held.shape)
    lists = [np.flatnonzero(row) for row in held]
    schema = search.pa.schema([("doc_id", "int64"), ("terms", search.pa.list_(search.pa.int32())), ("impacts", search.pa.list_(search.pa.int32()))])
    rows = [range(400), [r.tolist() for r in lists], [impacts[i, r].tolist() for i, r in enumerate(lists)]]
    bucket = search.Bucket(search.pa.record_batch([search.pa.array(c, f.type) for c, f in zip(rows, schema, strict=True)], schema=schema), 60)
    for _ in range(50):
        terms = draw.permutation(60)[: draw.integers(1, 12)]
        weights = -np.sort(-draw.integers(0, 9000, len(terms)))
        scores = impacts[:, terms] @ weights
        mark = int(np.sort(scores)[-draw.integers(1, 30)])
        found = bucket.survivors(terms, weights, mark)
        assert set(np.flatnonzero((scores >= mark) & (scores > 0))) <= set(found)
        assert (bucket.scores(found, terms, weights) == scores[found]).all()


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_as_by_weighing_each_document(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 500)
    monkeypatch.setattr(resampling, "INTERNED", 1000)
    texts = odd_texts() + [(100 + i, prose(i, 10 + i % 60, "abcXY-")) for i in range(150)]
    target = ["a b ab ba", None, prose(5, 200, "abc")]

    def buckets(text):
        words = _terms(text)
        grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(g.encode()) % 500 for g in grams]

    source, wanted = (np.bincount(sum(map(buckets, t), []), minlength=500) for t in ([t for _, t in texts], target))
    gain = [math.floor(1000 * math.log((t + 1) * (source.sum() + 500) / ((s + 1) * (wanted.sum() + 500)))) for s, t in zip(source.tolist(), wanted.tolist(), strict=True)]
    want = []
    for i, text in texts:
        held = buckets(text)
        weight = sum(gain[b] for b in held) // len(held) if held else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(_terms(text)) >= 20])
    enough = sorted((r for r in want if r[5]), key=lambda r: (-r[3], _id_order(r[0])))
    for rank, row in enumerate(enough[: len(enough) * 10 // 100], 1):
        row[4] = rank
    rows = documents(spark, texts).selectExpr("*", "1 weight", "2 rank", "3 enough")
    found = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), longest, 500).collect()
    assert Counter(map(tuple, found)) == Counter(tuple(r[:5]) for r in want)


def test_equal_hashes_do_not_merge_words(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda gram: xxhash.xxh64_intdigest(gram) % 3)
    grams = [b"%d" % (i % 40) for i in range(200)]
    held = resampling.intern(grams, 1000)
    assert len({(s, g) for s, g in zip(held.slots.tolist(), grams, strict=True)}) == len(set(held.slots.tolist())) == 40
    assert [held.bucket[s] for s in held.slots] == [zlib.crc32(g) % 1000 for g in grams]
    assert set(held.count[held.slots]) == {5}


def _odd_vectors() -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0], [1.0, 0.0, 0.0], [-1.0, 0.0], [3.0, 0.0], [1.0, 0.0]]
    return [(i, v, 1) for i, v in enumerate(odd)] + [(20, [1.0, 0.0], None), (21, [1.0, 0.0], 2), (22, [1.0, 0.1], 1), (22, [1.0, 0.1], 1), (None, [0.0, 1.0], 1), (None, [0.0, 1.0], 1)]


def _expected_vectors(rows, similarity):
    usable = [r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    unit = [np.array(r[1]) / np.linalg.norm(r[1]) if u else None for r, u in zip(rows, usable, strict=True)]
    links = [[] for _ in rows]
    for i, a in enumerate(unit):
        for j, b in enumerate(unit[:i]):
            if a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] and a @ b >= similarity:
                links[i].append(j)
                links[j].append(i)
    out = []
    for i, r in enumerate(rows):
        seen, ahead = {i}, [i]
        while ahead:
            new = set(links[ahead.pop()]) - seen
            seen |= new
            ahead += new
        component = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((r[0], len(links[i]), component, r[0] == component))
    return Counter(out)


@pytest.mark.parametrize("block_values", [vectors.BLOCK_VALUES, 300])
def test_near_vectors_as_by_comparing_all_pairs(spark, monkeypatch, block_values):
    monkeypatch.setattr(vectors, "PIVOT_VECTORS", 20)
    monkeypatch.setattr(vectors, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(vectors, "COSINES", 1000)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 6))
    near = [centres[i % 12] + draw.normal(size=6) * 0.12 * (i % 4) for i in range(300)]
    rows = [(100 + int(i), v.astype(np.float32).tolist(), int(i) % 5 // 4) for i, v in zip(draw.permutation(300), near, strict=True)] + _odd_vectors()
    found = vectors.near_vectors(spark.createDataFrame([(*r, "x") for r in rows], VECTORS).repartition(3)).collect()
    assert Counter(map(tuple, found)) == _expected_vectors(rows, 0.98)


def test_cells_hold_all_that_is_within_reach():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(500, 4))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    home, near = vectors.cells_within(rows, rows[:9], 0.2)
    i, j = np.nonzero(np.linalg.norm(rows[:, None] - rows, axis=2) <= 0.2)
    assert near[i, home[j]].all() and near.sum() < 0.7 * near.size


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert search.search(none, items).collect() == [] == search.search(documents(spark, ["a"]), items.limit(0)).collect()
    assert resampling.resample(none, items).collect() == []
    assert resampling.resample(documents(spark, ["a"]), items.limit(0)).count() == 1
    assert vectors.near_vectors(spark.createDataFrame([], VECTORS)).collect() == []
