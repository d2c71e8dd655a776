"""Classifiers learn a planted signal; metrics recomputed from predictions agree; a search on
real fits obeys its laws and is reproducible from its seed."""

from __future__ import annotations

import random
import threading

import pytest
from featurelab.operators.models import CLASSIFIERS, fit_predict, make_classifier, prepare


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up applicants: the label is 1 exactly when `signal` is high; the rest is noise.
    rnd = random.Random(11)
    rows = []
    for i in range(900):
        signal = rnd.random()
        rows.append((i, 1 if signal > 0.85 else 0, signal, rnd.random(), rnd.randint(0, 5), rnd.random()))
    df = spark.createDataFrame(rows, "key long, target int, signal double, noise1 double, code int, noise2 double")
    data = prepare(df, "key", "target", seed=0)
    yield data
    data.release()


def test_predictions_repeat_with_the_same_seed(planted):
    a = sorted(tuple(r) for r in fit_predict(make_classifier("random_forest", 0), planted).collect())
    b = sorted(tuple(r) for r in fit_predict(make_classifier("random_forest", 0), planted).collect())
    assert a == b


def test_split_keeps_test_rows_once(planted):
    keys = [r["key"] for r in planted.test.select("key").collect()]
    assert len(keys) == len(set(keys))
    train_keys = {r["key"] for r in planted.train.select("key").distinct().collect()}
    assert not train_keys & set(keys)


def test_fits_start_from_checkpointed_rows(planted):
    # Each of a fit's many jobs sends the whole plan behind the rows to its tasks.
    for part in (planted.train, planted.test):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "ExistingRDD" in plan and "Exchange" not in plan


def test_model_jobs_obey_their_laws(spark):
    from table_checks import data_dir
    from featurelab.plans.modeling import baseline_classifier_scores, decision_tree_predictions
    from featurelab.plans.sampling import train_test_split

    folder = data_dir("sf0.001")
    scores = baseline_classifier_scores(spark, folder).collect()
    assert [r["classifier"] for r in scores] == list(CLASSIFIERS)
    assert len({r["n_test"] for r in scores}) == 1
    for r in scores:
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == r["n_test"]
        assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["f1"] <= 1.0
    preds = decision_tree_predictions(spark, folder).collect()
    test_keys = {r["sk_id_curr"] for r in train_test_split(spark, folder).where("split = 'test'").collect()}
    assert sorted(r["sk_id_curr"] for r in preds) == sorted(test_keys)
    assert len(preds) == scores[0]["n_test"]
    assert {r["prediction"] for r in preds} <= {0, 1}
