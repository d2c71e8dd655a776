"""Selection-stage jobs: classifier predictions, metrics, baseline scores and feature-subset
searches over the feature table.

Every job builds the feature table, writes it as a headered CSV folder, reads it back (the
hand-off between stages), splits applicants by a seeded key hash, oversamples defaulters in
the training part only and caches the assembled vectors for all fits. The five classifiers of
a sweep are searched concurrently from driver threads; Spark runs their jobs side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from featurelab.operators.metrics import binary_metrics, check_metric
from featurelab.operators.models import CLASSIFIERS, ModelData, fit_predict, make_classifier, prepare
from featurelab.operators.selection import Scorer, hill_climb, joint_search, neighbour_scores, simulated_annealing
from featurelab.plans.features import read_feature_table, write_feature_table
from featurelab.plans.selection_log import drop_counts
from featurelab.sources.selection_log import append_lines, format_names
from featurelab.sources.tables import APPLICANT_KEY, APPLICATION, LABEL, read_table
from featurelab.workspace import join, run_dir, shared_root

# ---------------------------------------------------------------- metrics of fixed predictions


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with ``label`` = target and a fixed rule as ``prediction``:
    1 when the second external score is below 0.4, else 0 (also when it is missing)."""
    app = read_table(spark, data_dir, APPLICATION)
    return app.select(
        "name_contract_type",
        F.col(LABEL).alias("label"),
        F.when(F.col("ext_source_2") < 0.4, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, errors, precision, recall and positive-class F1."""
    return binary_metrics(_rule_predictions(spark, data_dir))


def prediction_metrics_by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics per contract type (null is a group of its own)."""
    return binary_metrics(_rule_predictions(spark, data_dir), by=["name_contract_type"])


def _metrics_sql(by: str | None) -> str:
    sel = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
WITH p AS (SELECT name_contract_type, target AS label,
                  CASE WHEN ext_source_2 < 0.4 THEN 1 ELSE 0 END AS prediction
           FROM application_train),
c AS (SELECT {sel}COUNT(*) AS n_rows,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM p {group}),
r AS (SELECT *, CASE WHEN n_rows > 0 THEN (tp + tn)::DOUBLE / n_rows ELSE 0 END AS accuracy,
             fp + fn AS num_wrong,
             CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall
      FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
               ELSE 0 END AS f1
FROM r"""


PREDICTION_METRICS_SQL = _metrics_sql(None)
PREDICTION_METRICS_BY_CONTRACT_TYPE_SQL = _metrics_sql("name_contract_type")


# ---------------------------------------------------------------- model data


def model_data(
    spark: SparkSession,
    data_dir: str | None,
    seed: int = 0,
    root: str | None = None,
    features_path: str | None = None,
    sampled: bool = False,
) -> tuple[ModelData, str]:
    """Split, rebalance and cache the feature table for fitting: the one at ``features_path``, or
    without it a new one, built from the tables and written. A table that the sampling stage wrote is
    ``sampled`` and not rebalanced again.

    Returns the model data and the run folder holding the written tables (a new one unless
    ``root`` is given).
    """
    root = root or run_dir(spark, "selection")
    if features_path:
        features = read_feature_table(spark, features_path)
    else:
        features = write_feature_table(spark, data_dir, join(root, "features"), mode="overwrite")
    return prepare(features, APPLICANT_KEY, LABEL, seed, sampled=sampled), root


def predictions(spark: SparkSession, data_dir: str, classifier: str, seed: int = 0) -> DataFrame:
    """One default classifier trained on the rebalanced training rows; its predictions for
    every test applicant: ``sk_id_curr, label, prediction``."""
    data, root = model_data(spark, data_dir, seed)
    path = join(root, f"predictions_{classifier}")
    try:
        # The predictions are written once so the cached inputs can be released.
        fit_predict(make_classifier(classifier, seed), data).write.parquet(path)
    finally:
        data.release()
    return spark.read.parquet(path)


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (100 iterations, no regularisation, threshold 0.5)."""
    return predictions(spark, data_dir, "logistic")


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A decision tree (Gini impurity, depth 5, 32 bins, seed 0)."""
    return predictions(spark, data_dir, "decision_tree")


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest (20 trees of depth 5, bootstrap, seed 0)."""
    return predictions(spark, data_dir, "random_forest")


def gradient_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds of depth 5, step 0.1, logistic loss, seed 0)."""
    return predictions(spark, data_dir, "gradient_boost")


def linear_svc_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A linear support vector classifier (100 iterations, no regularisation, threshold 0)."""
    return predictions(spark, data_dir, "linear_svc")


# ---------------------------------------------------------------- baseline and neighbours

BASELINE_SCHEMA = StructType(
    [
        StructField("classifier", StringType()),
        StructField("n_test", LongType()),
        StructField("tp", LongType()),
        StructField("tn", LongType()),
        StructField("fp", LongType()),
        StructField("fn", LongType()),
        StructField("accuracy", DoubleType()),
        StructField("f1", DoubleType()),
    ]
)


def baseline_scores(data: ModelData, seed: int = 0, classifiers=CLASSIFIERS) -> list[tuple]:
    """Each classifier fitted on all features and scored on the test rows, concurrently."""

    def one(name):
        m = binary_metrics(fit_predict(make_classifier(name, seed), data)).first()
        return (name, int(m["n_rows"]), int(m["tp"]), int(m["tn"]), int(m["fp"]), int(m["fn"]),
                float(m["accuracy"]), float(m["f1"]))

    with ThreadPoolExecutor(max_workers=len(classifiers)) as pool:
        return list(pool.map(one, classifiers))


def baseline_classifier_scores(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Five default classifiers scored on all features of one shared split."""
    data, _ = model_data(spark, data_dir, seed)
    try:
        rows = baseline_scores(data, seed)
    finally:
        data.release()
    return spark.createDataFrame(rows, BASELINE_SCHEMA)


NEIGHBOUR_SCHEMA = StructType(
    [
        StructField("candidate", IntegerType()),
        StructField("flipped", ArrayType(StringType())),
        StructField("n_features", IntegerType()),
        StructField("score", DoubleType()),
    ]
)


def neighbor_scores(
    spark: SparkSession, data_dir: str, classifier: str = "logistic", metric: str = "f1", seed: int = 0
) -> DataFrame:
    """Five random neighbours of the full feature set, each fitted and scored."""
    data, _ = model_data(spark, data_dir, seed)
    try:
        scorer = Scorer(data.features, metric, data, make_classifier(classifier, seed))
        rows = neighbour_scores(scorer, seed)
    finally:
        data.release()
    return spark.createDataFrame(rows, NEIGHBOUR_SCHEMA)


# ---------------------------------------------------------------- searches

SEARCH_SCHEMA = StructType(
    [
        StructField("classifier", StringType()),
        StructField("metric", StringType()),
        StructField("start_score", DoubleType()),
        StructField("final_score", DoubleType()),
        StructField("rounds", IntegerType()),
        StructField("n_fits", IntegerType()),
        StructField("kept", ArrayType(StringType())),
        StructField("dropped", ArrayType(StringType())),
        StructField("best_score", DoubleType()),
    ]
)

TRACE_SCHEMA = StructType(
    [
        StructField("classifier", StringType()),
        StructField("round", IntegerType()),
        StructField("candidate", IntegerType()),
        StructField("mask", ArrayType(StringType())),
        StructField("score", DoubleType()),
        StructField("temperature", DoubleType()),
        StructField("accepted", BooleanType()),
    ]
)

METHODS = ("simulated_annealing", "hill_climb", "baseline")


def search(
    data: ModelData,
    method: str = "simulated_annealing",
    metric: str = "f1",
    seed: int = 0,
    classifiers=CLASSIFIERS,
):
    """Run one search per classifier on the same split, concurrently; results in classifier
    order. Each classifier's random stream is seeded from ``seed`` and its position."""
    check_metric(metric)
    if method not in ("simulated_annealing", "hill_climb"):
        raise ValueError(f"unknown search {method!r}; choose simulated_annealing or hill_climb")

    def one(args):
        pos, name = args
        scorer = Scorer(data.features, metric, data, make_classifier(name, seed), label=name)
        sub_seed = seed * 1000 + pos
        if method == "hill_climb":
            return hill_climb(scorer, name, sub_seed)
        return simulated_annealing(scorer, name, sub_seed)

    with ThreadPoolExecutor(max_workers=len(classifiers)) as pool:
        return list(pool.map(one, enumerate(classifiers)))


def record_search(
    spark: SparkSession, results, root: str, log_path: str | None = None, run: str | None = None
) -> tuple[DataFrame, str]:
    """Write the trace table under ``root`` and append each classifier's dropped list to the
    selection log; returns the result rows and the log path. All runs share one log under the
    checkpoint folder unless ``log_path`` names another. A repeated ``run`` replaces its lines."""
    trace = [
        (r.classifier, t.round, t.candidate, t.kept, float(t.score), t.temperature, t.accepted)
        for r in results
        for t in r.trace
    ]
    spark.createDataFrame(trace, TRACE_SCHEMA).coalesce(1).write.mode("append").parquet(join(root, "trace"))
    log_path = log_path or join(shared_root(spark), "featurelab", "selection_log")
    append_lines(spark, log_path, [format_names(r.dropped) for r in results], run)
    rows = [
        (r.classifier, r.metric, float(r.start_score), float(r.final_score), r.rounds, r.n_fits,
         r.kept, r.dropped, float(r.best_score))
        for r in results
    ]
    return spark.createDataFrame(rows, SEARCH_SCHEMA), log_path


def run_selection(
    spark: SparkSession,
    data_dir: str | None,
    method: str = "simulated_annealing",
    metric: str = "f1",
    seed: int = 0,
    log_path: str | None = None,
    root: str | None = None,
    features_path: str | None = None,
    sampled: bool = False,
    run: str | None = None,
) -> tuple[DataFrame, str]:
    """The selection stage: build features, split, rebalance, search five classifiers (or
    score them on all features with ``method='baseline'``), record the outcome.

    Features are read from ``features_path`` when an earlier run wrote them there, ``sampled`` if by
    the sampling stage. The dropped lists are appended to ``log_path``, or to the log that all runs
    share, under the name ``run``.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; choose one of {', '.join(METHODS)}")
    data, root = model_data(spark, data_dir, seed, root, features_path, sampled)
    try:
        if method == "baseline":
            return spark.createDataFrame(baseline_scores(data, seed), BASELINE_SCHEMA), ""
        results = search(data, method, metric, seed)
    finally:
        data.release()
    return record_search(spark, results, root, log_path, run)


def hill_climb_selection(spark: SparkSession, data_dir: str, metric: str = "f1", seed: int = 0) -> DataFrame:
    """First-improvement hill climbing for each of the five classifiers."""
    out, _ = run_selection(spark, data_dir, "hill_climb", metric, seed)
    return out.drop("best_score")


def annealing_selection(spark: SparkSession, data_dir: str, metric: str = "f1", seed: int = 0) -> DataFrame:
    """Simulated annealing for each of the five classifiers (the default selection mode)."""
    out, _ = run_selection(spark, data_dir, "simulated_annealing", metric, seed)
    return out


#: Settings that are searched with the features, for each classifier: its default first.
SETTINGS = {
    "logistic": {"regParam": [0.0, 0.01, 0.1], "elasticNetParam": [0.0, 0.5, 1.0]},
    "decision_tree": {"maxDepth": [5, 3, 8], "minInstancesPerNode": [1, 10, 50]},
    "random_forest": {"numTrees": [20, 10, 40], "maxDepth": [5, 3, 8]},
    "gradient_boost": {"maxIter": [20, 10, 30], "stepSize": [0.1, 0.05, 0.2]},
    "linear_svc": {"regParam": [0.0, 0.01, 0.1], "maxIter": [100, 50, 200]},
}

JOINT_SCHEMA = (
    "classifier string, metric string, start_score double, final_score double, rounds int, n_fits int, "
    "kept array<string>, dropped array<string>, settings map<string,string>"
)


def search_settings(data: ModelData, classifier: str, metric: str = "f1", seed: int = 0, choices: dict | None = None) -> tuple:
    """The best features and settings found for one classifier, as a row of ``JOINT_SCHEMA``."""
    choices = choices or SETTINGS[classifier]
    scorers: dict[tuple, Scorer] = {}

    def score(mask, settings):
        key = tuple(settings.values())
        if key not in scorers:
            scorers[key] = Scorer(data.features, metric, data, make_classifier(classifier, seed, **settings), label=classifier)
        return scorers[key].score(mask)

    r = joint_search(score, len(data.features), choices, metric, seed * 1000 + CLASSIFIERS.index(classifier))
    kept, dropped = ([f for f, k in zip(data.features, r.mask, strict=True) if k == wanted] for wanted in (True, False))
    settings = {name: str(value) for name, value in r.settings.items()}
    return classifier, metric, r.start_score, r.final_score, r.rounds, r.n_fits, kept, dropped, settings


def joint_settings_search(spark: SparkSession, data_dir: str, metric: str = "f1", seed: int = 0, settings: dict = SETTINGS) -> DataFrame:
    """Features and settings searched together for each of the five classifiers."""
    check_metric(metric)
    data, _ = model_data(spark, data_dir, seed)
    try:
        with ThreadPoolExecutor(max_workers=len(CLASSIFIERS)) as pool:
            rows = list(pool.map(lambda name: search_settings(data, name, metric, seed, settings[name]), CLASSIFIERS))
    finally:
        data.release()
    return spark.createDataFrame(rows, JOINT_SCHEMA)


def search_trace(spark: SparkSession, data_dir: str, metric: str = "f1", seed: int = 0) -> DataFrame:
    """Every mask a hill-climbing sweep of the five classifiers scored, as written to its trace
    table: ``classifier, round, candidate, mask`` (kept features), ``score``; round 0 is the
    full feature set. Per classifier the row count equals its ``n_fits``."""
    root = run_dir(spark, "selection")
    run_selection(spark, data_dir, "hill_climb", metric, seed, root=root)
    return spark.read.parquet(join(root, "trace")).select("classifier", "round", "candidate", "mask", "score")


def end_to_end_selection(
    spark: SparkSession, data_dir: str, metric: str = "f1", seed: int = 0, method: str = "hill_climb"
) -> DataFrame:
    """The whole chain, ending in how often each feature was dropped by this run's searches:
    ``feature, times_dropped``. The run keeps a log of its own for that."""
    root = run_dir(spark, "selection")
    _, log_path = run_selection(spark, data_dir, method, metric, seed, join(root, "selection_log"), root)
    return drop_counts(spark.read.parquet(log_path))
