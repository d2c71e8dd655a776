"""Hand-worked cases for boundaries, ties and nulls, one per operator rule."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.functions.columns import combine_flags, missed_payment, suffix_collisions
from featurelab.operators.encode import CategoryCodes, fit_dictionary
from featurelab.operators.history import collapse_by_type, collapse_mean, latest
from featurelab.operators.impute import fill_values, impute
from featurelab.operators.profile import sparse_columns
from featurelab.operators.sampling import oversample


def test_sparse_threshold_is_inclusive(spark):
    # 200 rows; columns with 0, 1, 2 and 3 nulls: 1% (2 of 200) is pruned.
    rows = [(i, None if i < 1 else i, None if i < 2 else i, None if i < 3 else i, i) for i in range(200)]
    rows = [(r[0], r[4], r[1], r[2], r[3]) for r in rows]
    df = spark.createDataFrame(rows, "id int, c0 int, c1 int, c2 int, c3 int")
    assert sorted(sparse_columns(df, 0.01)) == ["c2", "c3"]


def test_sparse_on_empty_table_prunes_nothing(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert sparse_columns(df, 0.01) == []


def test_category_codes_frequency_then_binary_order(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "s string")
    codes = CategoryCodes.fit(df, "t", ["s"])
    d = {r["category"]: (r["code"], r["n_rows"]) for r in codes.dictionary.collect()}
    assert d == {"a": (0, 2), "b": (1, 2), "c": (2, 1), None: (3, 1)}
    unseen = spark.createDataFrame([("z",), ("a",), (None,)], "s string")
    out = [r["s_indexed"] for r in codes.transform(unseen).collect()]
    assert out == [3, 0, 3]


def test_dictionary_null_row_present_without_nulls(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",)], "s string")
    rows = {r["category"]: (r["code"], r["n_rows"]) for r in fit_dictionary(df, "t", ["s"]).collect()}
    assert rows[None] == (2, 0)


def test_case_and_blanks_are_separate_categories(spark):
    df = spark.createDataFrame([("A",), ("a",), (" a",), ("a",)], "s string")
    rows = {r["category"]: r["code"] for r in fit_dictionary(df, "t", ["s"]).collect()}
    assert rows == {"a": 0, " a": 1, "A": 2, None: 3}


def test_fill_rules(spark):
    df = spark.createDataFrame(
        [(1, 0, 0, 1, 1.0, 7.0), (2, 0, 0, 1, 2.0, 8.0), (3, 1, 2, 5, 6.0, 9.0), (4, 1, None, None, None, None)],
        "id int, y int, code int, n int, x double, joined double",
    )
    fills = {
        r["feature"]: (r["rule"], r["fill_value"])
        for r in fill_values(df, "id", "y", ["code"], ["code", "n", "x"]).collect()
    }
    assert fills == {"code": ("max", 2.0), "n": ("mode", 1.0), "x": ("mean", 3.0), "joined": ("zero", 0.0)}
    out = impute(df, fill_values(df, "id", "y", ["code"], ["code", "n", "x"])).where("id = 4").first()
    assert (out["code"], out["n"], out["x"], out["joined"]) == (2, 1, 3.0, 0.0)


def test_fill_value_of_all_null_column_is_zero(spark):
    df = spark.createDataFrame([(1, 0, None), (2, 1, None)], "id int, y int, n int")
    r = fill_values(df, "id", "y", [], ["n"]).first()
    assert (r["rule"], r["fill_value"]) == ("mode", 0.0)


def test_impute_fills_nan(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 4.0)], "id int, x double")
    out = impute(df, {"x": 4.0}).orderBy("id").collect()
    assert [r["x"] for r in out] == [4.0, 4.0]


def test_flag_total_null_when_any_flag_null(spark):
    df = spark.createDataFrame([(1, 0, 1), (1, None, 1)], "a int, b int, c int")
    assert [r[0] for r in df.select(combine_flags(["a", "b", "c"])).collect()] == [2, None]


def test_missed_payment_flags(spark):
    rows = [(5.0, 5.0, 9.0, 9.0), (5.0, 6.0, 9.0, 9.0), (5.0, 4.0, 9.0, 8.0), (5.0, None, 9.0, None), (5.0, None, 9.0, 8.0)]
    df = spark.createDataFrame(rows, "due double, paid double, amount_due double, amount_paid double")
    flags = [r[0] for r in df.select(missed_payment("due", "paid", "amount_due", "amount_paid")).collect()]
    assert flags == [0, 1, 1, 0, 1]
    assert sum(flags) == 3


def test_latest_keeps_ties_and_null_key_group(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, None), (2, None), (None, 3)], "k int, o int")
    got = sorted(latest(df, "k", "o").collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [(1, 5), (1, 5), (None, 3)]


def test_latest_cascade_has_no_fallback(spark):
    df = spark.createDataFrame([(1, 9, 1), (1, 9, 2), (1, 8, 7), (2, 9, None), (2, 8, 1)], "k int, a int, b int")
    assert [tuple(r) for r in latest(df, "k", ["a", "b"]).collect()] == [(1, 9, 2)]


def test_collapse_mean(spark):
    df = spark.createDataFrame([(1, 0, 10.0), (1, 1, None), (2, 2, 5.0)], "k int, code int, amount double")
    got = {r["k"]: (r["code"], r["amount"]) for r in collapse_mean(df, "k").collect()}
    assert got == {1: (0.5, 10.0), 2: (2.0, 5.0)}


def test_collapse_by_type_aligns_by_name(spark):
    df = spark.createDataFrame([(1, 10.0, 5), (1, 20.0, 3), (2, 7.0, 4)], "k int, amount double, term int")
    out = collapse_by_type(df, "k")
    assert dict(out.dtypes)["term"] == "int"
    got = {r["k"]: (r["amount"], r["term"]) for r in out.collect()}
    assert got == {1: (15.0, 3), 2: (7.0, 4)}


def test_suffix_collisions(spark):
    left = spark.createDataFrame([], "id int, amount double")
    right = spark.createDataFrame([], "id int, amount double, term int")
    assert suffix_collisions(right, left.columns, ["id"], "_PREV").columns == ["id", "amount_PREV", "term"]


def test_oversample_counts(spark):
    rows = [(i, 1) for i in range(3)] + [(10 + i, 0) for i in range(10)] + [(99, None)]
    df = spark.createDataFrame(rows, "id int, y int")
    out = oversample(df, "y").groupBy("y").count().collect()
    assert {r["y"]: r["count"] for r in out} == {1: 9, 0: 10}


def test_oversample_fails_on_empty_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "id int, y int")
    with pytest.raises(ValueError):
        oversample(df, "y")


def _features(n=20):
    return [f"f{i}" for i in range(n)]


def test_rank_rows_is_a_permutation(spark):
    from featurelab.operators.ranking import row_ranks

    df = spark.createDataFrame([(f"n{i}", i % 7) for i in range(200)], "feature string, times_dropped int")
    out = row_ranks(df.repartition(5), [F.desc("times_dropped"), F.asc("feature")]).collect()
    ranks = sorted(r["rank"] for r in out)
    assert ranks == list(range(1, 201))
    ordered = [r["feature"] for r in sorted(out, key=lambda r: r["rank"])]
    want = [f for f, _ in sorted(((f"n{i}", i % 7) for i in range(200)), key=lambda t: (-t[1], t[0]))]
    assert ordered == want


def test_duplicate_and_unique_rows(spark):
    from featurelab.operators.history import duplicate_keys, duplicate_rows, unique_rows

    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k int, v string")
    assert sorted((r["k"] is None, r["k"] or 0, r["n_rows"]) for r in duplicate_keys(df, "k").collect()) == [
        (False, 1, 2),
        (True, 0, 2),
    ]
    # A null key never matches in a join, so null-key rows count as unique rows.
    assert sorted(r["v"] for r in duplicate_rows(df, "k").collect()) == ["a", "b"]
    assert sorted(r["v"] for r in unique_rows(df, "k").collect()) == ["c", "d", "e"]


def test_enrich_and_attach_keep_every_parent(spark):
    from featurelab.operators.history import attach, enrich

    parent = spark.createDataFrame([(1, 10.0), (2, 20.0), (None, 30.0)], "id int, amount double")
    child = spark.createDataFrame([(1, 5.0, 3), (1, 6.0, 4), (3, 7.0, 5)], "id int, amount double, term int")
    got = enrich(parent, child, "id", "_prev")
    assert got.columns == ["id", "amount", "amount_prev", "term"]
    assert got.count() == 4
    a = sorted((r["id"] is None, r["id"] or 0, r["amount"], r["term"] or 0) for r in attach(parent, child.drop("amount"), "id").collect())
    assert a == [(False, 1, 10.0, 3), (False, 1, 10.0, 4), (False, 2, 20.0, 0), (True, 0, 30.0, 0)]


def test_with_group_max(spark):
    from featurelab.operators.history import with_group_max

    df = spark.createDataFrame([(1, 3), (1, 7), (2, 5)], "k int, o int")
    got = sorted(tuple(r) for r in with_group_max(df, "k", "o", "top").collect())
    assert got == [(1, 3, 7), (1, 7, 7), (2, 5, 5)]


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    from featurelab.sources.csv import read_csv, write_csv

    # Made-up values with blanks, commas, quotes, an empty string and a line break.
    rows = [(1, "  lead", 1.5), (2, "trail  ", None), (3, 'a, "quoted" value', 2.0), (4, None, 3.25), (5, "", 4.0), (6, "two\nlines", 5.0)]
    df = spark.createDataFrame(rows, "id int, text string, x double")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, multi_line=True)
    assert dict(back.dtypes) == {"id": "int", "text": "string", "x": "double"}
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])
    write_csv(back, path + "2")
    assert sorted(tuple(r) for r in read_csv(spark, path + "2", multi_line=True).collect()) == sorted(rows, key=lambda r: r[0])


def test_copy_counts_match_distinct_with_odd_values(spark):
    from featurelab.operators.profile import copy_counts

    rows = [(1, 0.0, "a"), (1, -0.0, "a"), (2, float("nan"), None), (2, float("nan"), None),
            (None, None, None), (None, None, None), (3, 1.5, "b"), (3, 1.5, "c")]
    df = spark.createDataFrame(rows, "k int, x double, s string")
    r = copy_counts(df, "t").first()
    assert (r["n_rows"], r["n_distinct_rows"], r["n_extra_copies"]) == (8, df.distinct().count(), 8 - df.distinct().count())
    assert r["n_distinct_rows"] == 5


def test_repeated_keys_counts_rows_and_distinct_rows(spark):
    from featurelab.operators.integrity import repeated_keys

    rows = [(1, 0, "X"), (1, 0, "X"), (1, 0, "C"), (1, -1, "C"), (2, 0, "C"), (None, 0, "C"), (None, 0, "C"), (3, None, "X"), (3, None, "X")]
    df = spark.createDataFrame(rows, "loan long, m int, status string")
    got = sorted(tuple(r) for r in repeated_keys(df, "loan", "m").collect())
    assert got == [(1, 0, 3, 2)]


def test_thousands_of_categories_get_their_codes(spark):
    # The first hundred categories of s occur twice, the others once; one in ten values of t is null.
    df = spark.range(5000).selectExpr("id", "concat('c', id) AS s", "IF(id % 10 = 0, NULL, concat('t', id % 10)) AS t")
    df = df.union(df.where("id < 100"))
    out = CategoryCodes.fit(df, "t", ["s", "t"]).transform(df)
    assert out.dtypes == [("id", "bigint"), ("s_indexed", "int"), ("t_indexed", "int")]
    rows = {r["id"]: (r["s_indexed"], r["t_indexed"]) for r in out.collect()}
    assert out.count() == 5100 and len({s for s, _ in rows.values()}) == 5000
    assert {rows[i][0] for i in range(100)} == set(range(100))
    assert rows[10][1] == 9 and rows[1][1] == 0 and rows[19][1] == 8


def test_undersample_keeps_every_positive(spark):
    from featurelab.operators.sampling import undersample

    rows = [(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(400)] + [(999, None)]
    df = spark.createDataFrame(rows, "id long, y int")
    out = undersample(df, "y", "id", seed=0).collect()
    kept = Counter(r["y"] for r in out)
    assert kept[1] == 40 and None not in kept
    assert abs(kept[0] - 40) <= 5 * (40 * (1 - 40 / 400)) ** 0.5
    # With more positives than negatives every row of both classes stays.
    many = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)], "id long, y int")
    assert undersample(many, "y", "id").count() == 40


def test_class_balance_without_positives(spark):
    from featurelab.operators.sampling import class_balance

    df = spark.createDataFrame([(1, 0), (2, 0), (3, None), (4, 2)], "id int, y int")
    r = class_balance(df, "y").first()
    assert (r["n_rows"], r["n_positive"], r["n_negative"], r["n_other"]) == (4, 0, 2, 2)
    assert r["negatives_per_positive"] is None and r["oversample_factor"] is None
