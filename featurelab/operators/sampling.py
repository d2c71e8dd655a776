"""Class balance, rebalancing and splitting of labelled rows.

Randomness is a seeded hash of each row's key (``featurelab.functions.random``), so a seed
gives the same rows on any partitioning, and each use has its own salt so the split and the
undersampling are independent. Only class counts (a few integers) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.random import seeded_uniform

SPLIT_SALT = "split"
UNDERSAMPLE_SALT = "undersample"


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """One row: ``n_rows, n_positive`` (label 1), ``n_negative`` (label 0), ``n_other``."""
    y = F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == 1).alias("n_positive"),
        F.count_if(y == 0).alias("n_negative"),
    ).withColumn("n_other", F.col("n_rows") - F.col("n_positive") - F.col("n_negative"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Class counts plus ``negatives_per_positive`` and ``oversample_factor`` (its floor, int);
    both null when there is no positive row."""
    c = class_counts(df, label)
    ratio = F.try_divide(F.col("n_negative").cast("double"), F.col("n_positive").cast("double"))
    factor = F.when(
        F.col("n_positive") > 0,
        F.floor(F.try_divide(F.col("n_negative"), F.col("n_positive"))).cast("int"),
    )
    return c.select(
        "n_rows", "n_positive", "n_negative", "n_other",
        ratio.alias("negatives_per_positive"), factor.alias("oversample_factor"),
    )


@dataclass(frozen=True)
class Balance:
    """Counts of the two classes and which one is the minority."""

    positives: int
    negatives: int

    @property
    def minority(self) -> int:
        return 1 if self.positives <= self.negatives else 0

    @property
    def factor(self) -> int:
        small, large = sorted((self.positives, self.negatives))
        return large // small

    def check(self) -> "Balance":
        if self.positives == 0 or self.negatives == 0:
            raise ValueError(
                f"cannot rebalance: {self.positives} positive and {self.negatives} negative rows"
            )
        return self


def balance_of(df: DataFrame, label: str, where=None) -> Balance:
    src = df if where is None else df.where(where)
    r = class_counts(src, label).first()
    return Balance(int(r["n_positive"]), int(r["n_negative"]))


def _replicate(df: DataFrame, copies) -> DataFrame:
    """Emit each row ``copies`` times (0 drops it); deterministic, no union, no shuffle."""
    return df.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).drop("__copy")


def oversample(df: DataFrame, label: str, balance: Balance | None = None) -> DataFrame:
    """Repeat each minority-class row floor(majority / minority) times, keep each majority row
    once, drop rows with another or null label. Fails when a class is empty."""
    b = (balance or balance_of(df, label)).check()
    y = F.col(label)
    copies = F.when(y == b.minority, F.lit(b.factor)).when(y == 1 - b.minority, F.lit(1)).otherwise(F.lit(0))
    return _replicate(df, copies)


def undersample(df: DataFrame, label: str, key: str, seed: int = 0, balance: Balance | None = None) -> DataFrame:
    """Keep every positive row and each negative row with probability positives / negatives
    (so all of them when positives are the majority), decided by a seeded hash of ``key``;
    other labels go. Fails when a class is empty."""
    b = (balance or balance_of(df, label)).check()
    y = F.col(label)
    u = seeded_uniform(seed, UNDERSAMPLE_SALT, key)
    keep = (y == 1) | ((y == 0) & (u < F.lit(b.positives / b.negatives)))
    return df.where(keep)


def split_column(key: str, test_fraction: float = 0.2, seed: int = 0, holdout_fraction: float = 0.0):
    """'test' with probability ``test_fraction`` by a seeded hash of the key, else 'train'.

    With ``holdout_fraction`` a third part, 'holdout', takes the next share of the hash range:
    rows a search never sees, for reporting the chosen subset's score. 'test' rows are the same
    with or without it.
    """
    u = seeded_uniform(seed, SPLIT_SALT, key)
    tagged = F.when(u < F.lit(test_fraction), F.lit("test"))
    if holdout_fraction > 0:
        tagged = tagged.when(u < F.lit(test_fraction + holdout_fraction), F.lit("holdout"))
    return tagged.otherwise(F.lit("train"))


def split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 0, out: str = "split",
    holdout_fraction: float = 0.0,
) -> DataFrame:
    """Tag every row with its split."""
    return df.withColumn(out, split_column(key, test_fraction, seed, holdout_fraction))


def rebalanced_split(
    df: DataFrame, key: str, label: str, test_fraction: float = 0.2, seed: int = 0, out: str = "split"
) -> tuple[DataFrame, Balance]:
    """Split first, then oversample the training part only, so copies never reach the test part.

    Returns the tagged rows (training minority rows repeated, other training labels dropped,
    test rows once with labels unchanged) and the training balance.
    """
    tagged = split(df, key, test_fraction, seed, out)
    b = balance_of(tagged, label, F.col(out) == "train").check()
    y = F.col(label)
    is_train = F.col(out) == "train"
    copies = (
        F.when(~is_train, F.lit(1))
        .when(y == b.minority, F.lit(b.factor))
        .when(y == 1 - b.minority, F.lit(1))
        .otherwise(F.lit(0))
    )
    return _replicate(tagged, copies), b
