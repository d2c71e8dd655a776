"""Properties checked against brute-force versions on small generated tables with odd rows
(null keys, null orders, exact repeats, ties)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurelab.operators.history import combine_children, latest, tied_latest
from featurelab.operators.sampling import rebalanced_split, split

small_int = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
rows_strategy = st.lists(st.tuples(small_int, small_int, small_int), min_size=0, max_size=25)


def _brute_latest(rows):
    tops = {}
    for k, a, b in rows:
        if a is None:
            continue
        cur = tops.get(k)
        cand = (a, b)
        if cur is None or (cand[0], -1 if cand[1] is None else cand[1]) > (cur[0], -1 if cur[1] is None else cur[1]):
            tops[k] = cand
    out = []
    for k, a, b in rows:
        t = tops.get(k)
        if t is not None and a == t[0] and b is not None and b == t[1]:
            out.append((k, a, b))
    return Counter(out)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_latest_cascade_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int")
    got = Counter(tuple(r) for r in latest(df, "k", ["a", "b"]).collect())
    assert got == _brute_latest(rows)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_latest_single_matches_max_and_filter(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int")
    got = Counter(tuple(r) for r in latest(df, "k", "a").collect())
    tops = {}
    for k, a, _ in rows:
        if a is not None:
            tops[k] = max(tops.get(k, a), a)
    want = Counter((k, a, b) for k, a, b in rows if a is not None and tops.get(k) == a)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_tied_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int").where("k is not null")
    got = {(r["k"], r["latest_value"], r["n_tied_rows"]) for r in tied_latest(df, "k", "a").collect()}
    by_key = defaultdict(list)
    for k, a, _ in rows:
        if k is not None and a is not None:
            by_key[k].append(a)
    want = set()
    for k, vals in by_key.items():
        top = max(vals)
        n = vals.count(top)
        if n >= 2:
            want.add((k, top, n))
    assert got == want


def _brute_combine(parent, children, link, group):
    """Join every parent row to all child rows (left joins) and collapse per group."""
    combos = defaultdict(list)
    for prow in parent:
        lists = []
        for name, (cols, crow_list) in children.items():
            matched = [c for c in crow_list if prow[link] is not None and c[link] == prow[link]]
            lists.append(matched or [{c: None for c in cols}])
        combined = [dict(prow)]
        for matched in lists:
            combined = [{**a, **b} for a in combined for b in matched]
        combos[prow[group]].extend(combined)
    return combos


def test_combine_children_matches_join_and_collapse(spark):
    # Made-up loans: parents with ties, a null link, children with repeated and null values.
    rnd = random.Random(7)
    parent = [
        {"g": rnd.choice([1, 2, 3]), "l": rnd.choice([10, 11, 12, 13, None]), "pi": rnd.choice([1, 2, None]), "pd": rnd.choice([1.5, 2.5, None])}
        for _ in range(12)
    ]
    # Links must be unique among parent rows of the previous-loan table.
    seen = set()
    parent = [p for p in parent if p["l"] is None or not (p["l"] in seen or seen.add(p["l"]))]
    a_rows = [{"l": rnd.choice([10, 11, 12, 99]), "ai": rnd.choice([0, 1, 1, None]), "ad": rnd.choice([0.5, 4.0, None])} for _ in range(15)]
    b_rows = [{"l": rnd.choice([10, 12, 13]), "bi": rnd.choice([5, 6, None])} for _ in range(9)]
    pdf = spark.createDataFrame([(p["g"], p["l"], p["pi"], p["pd"]) for p in parent], "g int, l int, pi int, pd double")
    adf = spark.createDataFrame([(r["l"], r["ai"], r["ad"]) for r in a_rows], "l int, ai int, ad double")
    bdf = spark.createDataFrame([(r["l"], r["bi"]) for r in b_rows], "l int, bi int")
    got = {r["g"]: r.asDict() for r in combine_children(pdf, {"a": adf, "b": bdf}, "l", "g").collect()}

    combos = _brute_combine(parent, {"a": (["ai", "ad"], a_rows), "b": (["bi"], b_rows)}, "l", "g")
    for g, rows in combos.items():
        for c in ("pi", "ai", "bi"):
            vals = [r[c] for r in rows if r[c] is not None]
            cnt = Counter(vals)
            want = None if not vals else min(cnt, key=lambda v: (-cnt[v], v))
            assert got[g][c] == want, (g, c)
        for c in ("pd", "ad"):
            vals = [r[c] for r in rows if r[c] is not None]
            want = None if not vals else sum(vals) / len(vals)
            assert (got[g][c] is None and want is None) or abs(got[g][c] - want) < 1e-9, (g, c)
    assert set(got) == set(combos)


def test_split_is_disjoint_complete_and_layout_free(spark):
    df = spark.range(2000).withColumnRenamed("id", "key")
    a = {r["key"]: r["split"] for r in split(df, "key", 0.2, seed=5).collect()}
    b = {r["key"]: r["split"] for r in split(df.repartition(7).orderBy(F.rand(1)), "key", 0.2, seed=5).collect()}
    assert a == b and len(a) == 2000
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 400) <= 5 * (0.16 * 2000) ** 0.5
    c = {r["key"]: r["split"] for r in split(df, "key", 0.2, seed=6).collect()}
    assert c != a


def test_rebalanced_split_keeps_copies_in_train(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(900)] + [(5000, None)]
    df = spark.createDataFrame(rows, "key long, y int")
    out, bal = rebalanced_split(df, "key", "y", 0.2, seed=0)
    got = out.collect()
    splits = defaultdict(set)
    for r in got:
        splits[r["key"]].add(r["split"])
    assert all(len(s) == 1 for s in splits.values())
    counts = Counter(r["key"] for r in got)
    for r in got:
        if counts[r["key"]] > 1:
            assert r["split"] == "train" and r["y"] == bal.minority
    # A row with a null label stays in the test part and is dropped from the training part.
    tag = split(df.where("key = 5000"), "key", 0.2, seed=0).first()["split"]
    assert counts.get(5000, 0) == (1 if tag == "test" else 0)


def test_keyed_results_do_not_depend_on_partitioning(spark):
    from featurelab.operators.history import combine_children

    rnd = random.Random(3)
    # Made-up parent and child rows with hot keys, ties and nulls.
    parent = spark.createDataFrame(
        [(rnd.choice([1, 2, 3, None]), i, rnd.choice([1, 2, None]), rnd.random()) for i in range(60)],
        "g int, l int, pi int, pd double",
    )
    child = spark.createDataFrame(
        [(rnd.choice([0, 1, 2, 3, 4, 5, None]), rnd.choice([7, 8, None]), rnd.random()) for _ in range(300)],
        "l int, ci int, cd double",
    )

    def run(p, c):
        out = combine_children(p, {"c": c}, "l", "g").collect()
        return sorted((r["g"] is None, r["g"] or 0, r["pi"], r["ci"], round(r["pd"], 9), round(r["cd"] or 0, 9)) for r in out)

    a = run(parent.coalesce(1), child.coalesce(1))
    b = run(parent.repartition(7), child.repartition(5, "l"))
    assert a == b
    la = sorted(map(tuple, latest(child.coalesce(1), "l", "ci").collect()), key=str)
    lb = sorted(map(tuple, latest(child.repartition(9), "l", "ci").collect()), key=str)
    assert la == lb


def test_seeded_uniform_agrees_with_sql(spark):
    import duckdb

    from featurelab.functions.random import seeded_uniform, seeded_uniform_sql

    keys = [0, 1, 42, 99999, 2**31 + 7, 2**40 + 3, -5]
    for seed in (0, 1, 17):
        df = spark.createDataFrame([(k,) for k in keys], "k long")
        got = {r["k"]: r["u"] for r in df.select("k", seeded_uniform(seed, "split", "k").alias("u")).collect()}
        con = duckdb.connect()
        con.execute("CREATE TABLE t(k BIGINT)")
        con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
        want = dict(con.execute(f"SELECT k, {seeded_uniform_sql(seed, 'split', 'k')} FROM t").fetchall())
        assert got == want
        assert all(0.0 <= u < 1.0 for u in got.values())


def test_combine_children_on_several_random_layouts(spark):
    for seed in range(4):
        rnd = random.Random(100 + seed)
        links = list(range(10, 18))
        rnd.shuffle(links)
        parent = [
            {"g": rnd.choice([1, 2, 3]), "l": links[i] if i < len(links) else None,
             "pi": rnd.choice([1, 2, 3, None]), "pd": rnd.choice([0.5, 2.5, 7.0, None])}
            for i in range(rnd.randint(3, 10))
        ]
        a_rows = [{"l": rnd.choice(links + [99]), "ai": rnd.choice([0, 1, 2, None]), "ad": rnd.choice([1.0, 3.0, None])}
                  for _ in range(rnd.randint(0, 25))]
        b_rows = [{"l": rnd.choice(links), "bi": rnd.choice([5, 6, None])} for _ in range(rnd.randint(0, 12))]
        pdf = spark.createDataFrame([(p["g"], p["l"], p["pi"], p["pd"]) for p in parent], "g int, l int, pi int, pd double")
        adf = spark.createDataFrame([(r["l"], r["ai"], r["ad"]) for r in a_rows], "l int, ai int, ad double")
        bdf = spark.createDataFrame([(r["l"], r["bi"]) for r in b_rows], "l int, bi int")
        got = {r["g"]: r.asDict() for r in combine_children(pdf, {"a": adf, "b": bdf}, "l", "g").collect()}
        combos = _brute_combine(parent, {"a": (["ai", "ad"], a_rows), "b": (["bi"], b_rows)}, "l", "g")
        assert set(got) == set(combos)
        for g, rows in combos.items():
            for c in ("pi", "ai", "bi"):
                vals = [r[c] for r in rows if r[c] is not None]
                cnt = Counter(vals)
                assert got[g][c] == (None if not vals else min(cnt, key=lambda v: (-cnt[v], v))), (seed, g, c)
            for c in ("pd", "ad"):
                vals = [r[c] for r in rows if r[c] is not None]
                want = None if not vals else sum(vals) / len(vals)
                assert (got[g][c] is None and want is None) or abs(got[g][c] - want) < 1e-9, (seed, g, c)


def test_holdout_split_leaves_test_rows_alone(spark):
    df = spark.range(3000).withColumnRenamed("id", "key")
    two = {r["key"]: r["split"] for r in split(df, "key", 0.2, seed=2).collect()}
    three = {r["key"]: r["split"] for r in split(df, "key", 0.2, seed=2, holdout_fraction=0.2).collect()}
    assert {k for k, v in two.items() if v == "test"} == {k for k, v in three.items() if v == "test"}
    n_hold = sum(v == "holdout" for v in three.values())
    assert abs(n_hold - 600) <= 5 * (0.16 * 3000) ** 0.5
    assert all(three[k] in ("train", "holdout") for k, v in two.items() if v == "train")
