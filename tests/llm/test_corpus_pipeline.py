"""Stages of the corpus pipeline on ids and languages that tell nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from llm_rows import DOCUMENTS, documents, odd_texts, prose

import corpus_pipeline
from featurelab.llm.storage import saved


def test_without_any_language_only_texts_without_letters_go(spark):
    rows = documents(spark, ["some words", "été", "12 .", "", None], lang=None)
    found = corpus_pipeline.identify_language(spark, saved(rows, "rows"), "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(0, None), (1, None)]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_whatever_the_ids(spark, stage):
    twice, nameless, shared, other = (prose(i, 60) for i in range(4))
    texts = [(1, twice), (1, twice), (None, nameless), (None, nameless), (5, shared), (5, other), (4, shared)]
    rows = saved(documents(spark, texts), "rows")
    found = stage(spark, rows, "")
    assert found.columns == rows.columns
    assert sorted((r.text, r.doc_id) for r in found.collect()) == sorted([(twice, 1), (nameless, None), (shared, 4), (other, 5)])


def _mixed(spark, ids):
    """Which of 240 made-up texts from two sources the mix takes, and how often."""
    rows = [(ids(i), prose(i, 60), "en", "ab"[i % 8 == 0], i) for i in range(240)]
    table = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "n_chars times", "n_chars time", "n_chars row_key")
    found = corpus_pipeline.mix(spark, saved(table, "rows"), "")
    assert found.columns == table.columns
    rows = found.collect()
    assert all(r.times == r.time == r.row_key == r.n_chars for r in rows)
    return Counter(r.n_chars for r in rows)


@pytest.mark.parametrize("ids", [lambda i: i, lambda i: None, lambda i: i // 5, lambda i: 7])
def test_mix_takes_rows_one_by_one_whatever_the_ids(spark, ids):
    times = _mixed(spark, ids)
    assert set(times.values()) <= {1, 2} and abs(sum(times.values()) - 1.5 * 240) <= 12
    # The smaller source reaches twice its 30 texts, up to a block at its end.
    assert 57 <= sum(n for i, n in times.items() if i % 8 == 0) <= 60


def test_all_stages_on_odd_rows_and_none(spark, tmp_path):
    for name, rows in {"odd": documents(spark, odd_texts()).selectExpr("*", "'x' score", "1 length"), "none": documents(spark, [])}.items():
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        found = corpus_pipeline.run(spark, str(tmp_path / name))
        assert (found.count() == 0) == (name == "none")
        filled = found.groupBy("sequence_id").agg({"length": "sum"}).collect()
        assert all(r[1] <= 4096 for r in filled)
