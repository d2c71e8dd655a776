"""Spark ML classifiers on a feature table: assemble, split, fit, predict.

Features are assembled into one vector once; every feature subset is then a ``VectorSlicer``
over the cached vectors, so trying a subset costs one fit and one scoring pass, not a new
scan of the table. Category codes go in as plain numbers, without one-hot encoding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from featurelab.functions.columns import feature_columns
from featurelab.operators.sampling import Balance, balance_of, rebalanced_split, split
from featurelab.workspace import checkpoint_root

# The five classifiers, in the order searches report them.
CLASSIFIERS = ("logistic", "decision_tree", "random_forest", "gradient_boost", "linear_svc")

# Rough bytes per cached row and feature, used to size partitions of the model data.
_BYTES_PER_VALUE = 8
_TARGET_PARTITION_BYTES = 64 * 1024 * 1024


def make_classifier(name: str, seed: int = 0, features_col: str = "features", label_col: str = "label", **params):
    """A Spark ML classifier with the library's defaults (Spark's own, plus a seed where the
    algorithm draws random numbers)."""
    common = {"featuresCol": features_col, "labelCol": label_col}
    if name == "logistic":
        return LogisticRegression(**common, **params)
    if name == "decision_tree":
        return DecisionTreeClassifier(**common, seed=seed, **params)
    if name == "random_forest":
        return RandomForestClassifier(**common, seed=seed, **params)
    if name == "gradient_boost":
        return GBTClassifier(**common, seed=seed, **params)
    if name == "linear_svc":
        return LinearSVC(**common, **params)
    raise ValueError(f"unknown classifier {name!r}; choose one of {', '.join(CLASSIFIERS)}")


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack columns into one vector, in order; a null input fails the job."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class ModelData:
    """Cached training and test vectors of one split, shared by every fit of a search."""

    train: DataFrame
    test: DataFrame
    features: list[str]
    key: str
    balance: Balance
    n_train: int
    n_test: int

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()

    def sliced(self, indices) -> tuple[DataFrame, DataFrame]:
        """Training and test rows restricted to the features at ``indices`` (in order)."""
        if len(indices) == len(self.features):
            return self.train, self.test
        slicer = VectorSlicer(inputCol="features", outputCol="subset", indices=[int(i) for i in indices])
        pick = lambda df: slicer.transform(df).drop("features").withColumnRenamed("subset", "features")
        return pick(self.train), pick(self.test)


def partitions_for(rows: int, width: int) -> int:
    size = rows * max(width, 1) * _BYTES_PER_VALUE
    return max(1, math.ceil(size / _TARGET_PARTITION_BYTES))


def prepare(
    features: DataFrame, key: str, label: str, seed: int = 0, test_fraction: float = 0.2, sampled: bool = False
) -> ModelData:
    """Split by key, oversample the training part, assemble vectors and cache both parts.

    A table that was oversampled before (``sampled``) is not oversampled again: copies of a row stay on
    one side, the training part keeps them, and the test part has each key once.

    Partitions are sized from the row count so a small table is not spread over many tiny
    tasks and a large one keeps each cached partition near 64 MB; hashing on the key keeps the
    copies of an oversampled row together. Both parts are checkpointed: a fit runs up to hundreds of
    short jobs, and each would otherwise carry the whole way back to the feature table to its tasks.
    """
    checkpoint_root(features.sparkSession)
    cols = feature_columns(features, key, label)
    if sampled:
        rows = split(features, key, test_fraction, seed)
        rows = rows.where("split = 'train'").unionByName(rows.where("split = 'test'").dropDuplicates([key]))
        balance = balance_of(rows, label, F.col("split") == "train").check()
    else:
        rows, balance = rebalanced_split(features, key, label, test_fraction, seed)
    vec = assemble(rows.withColumn("label", F.col(label).cast("double")), cols).select(
        key, "label", "features", "split"
    )
    sizes = {r["split"]: int(r["n"]) for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = {}
    counts = {}
    for name in ("train", "test"):
        part = vec.where(F.col("split") == name).drop("split")
        # Hash partitioning on the key and sorting inside partitions make the layout a function
        # of the data alone, so seeded fits (bootstrap, feature subsets) repeat exactly.
        part = (
            part.repartition(partitions_for(sizes.get(name, 0), len(cols)), key)
            .sortWithinPartitions(key)
            .checkpoint()
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        counts[name] = part.count()
        parts[name] = part
    return ModelData(parts["train"], parts["test"], cols, key, balance, counts["train"], counts["test"])


def fit_predict(estimator, data: ModelData, indices=None) -> DataFrame:
    """Fit on the training rows (optionally a feature subset) and predict the test rows.

    Returns ``key, label, prediction`` with integer label and prediction.
    """
    idx = list(range(len(data.features))) if indices is None else list(indices)
    train, test = data.sliced(idx)
    model = estimator.fit(train)
    return model.transform(test).select(
        data.key,
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
    )
