"""Per-loan results kept up to date as rows arrive.

Each job reads a table as a stream of files (in any batches and order), reduces every
micro-batch to one row per key with partially aggregated groupings (so a key holding a large
share of the rows costs one row per input partition before the shuffle), and upserts those
rows into a keyed result table (``KeyedSnapshots``). The stream's checkpoint records which
files each batch read; restarting with the same ``state_dir`` resumes from saved progress and
a replayed batch rewrites its own version, so no row is counted twice or never. The merge
rules are associative and commutative, so the result does not depend on batching or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from featurelab.functions.columns import missed_payment
from featurelab.plans.features import MISSED_PAYMENT_COUNTS_SQL
from featurelab.sources.tables import (
    BUREAU_BALANCE,
    BUREAU_KEY,
    INSTALLMENTS,
    POS_CASH,
    PREVIOUS_KEY,
    table_path,
)
from featurelab.streaming.snapshots import KeyedSnapshots
from featurelab.workspace import join, run_dir

MISSED_SCHEMA = StructType(
    [
        StructField(PREVIOUS_KEY, LongType()),
        StructField("num_missed_payments", IntegerType()),
        StructField("n_payment_rows", LongType()),
    ]
)

POS_LATEST_SCHEMA = StructType(
    [
        StructField(PREVIOUS_KEY, LongType()),
        StructField("latest_month", IntegerType()),
        StructField("n_latest_rows", LongType()),
        StructField("max_sk_dpd", IntegerType()),
    ]
)

BUREAU_LATEST_SCHEMA = StructType(
    [
        StructField(BUREAU_KEY, LongType()),
        StructField("latest_month", IntegerType()),
        StructField("n_latest_rows", LongType()),
        StructField("statuses", ArrayType(StringType())),
    ]
)


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (one file or a folder of files) read as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    # A single file: stream its folder, restricted to that file name.
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


def run_upserts(
    stream: DataFrame,
    table: KeyedSnapshots,
    reduce_batch,
    combine,
    checkpoint: str,
) -> DataFrame:
    """Process everything available now, batch by batch, then return the result table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        table.upsert(reduce_batch(batch), batch_id, combine)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return table.read()


# ---------------------------------------------------------------- missed payments


def missed_batch(batch: DataFrame) -> DataFrame:
    """Per loan in a batch: missed and all payment rows."""
    flag = missed_payment("days_instalment", "days_entry_payment", "amt_instalment", "amt_payment")
    return (
        batch.where(F.col(PREVIOUS_KEY).isNotNull())
        .groupBy(PREVIOUS_KEY)
        .agg(F.sum(flag).cast("int").alias("num_missed_payments"), F.count(F.lit(1)).alias("n_payment_rows"))
    )


def add_counts(j: DataFrame) -> DataFrame:
    return j.select(
        PREVIOUS_KEY,
        (F.col("new_num_missed_payments") + F.coalesce(F.col("old_num_missed_payments"), F.lit(0)))
        .cast("int")
        .alias("num_missed_payments"),
        (F.col("new_n_payment_rows") + F.coalesce(F.col("old_n_payment_rows"), F.lit(0))).alias("n_payment_rows"),
    )


def stream_missed_payments(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running missed-payment counts per loan over a stream of payment files."""
    schema = spark.read.parquet(source).schema
    table = KeyedSnapshots(spark, join(state_dir, "result"), PREVIOUS_KEY, MISSED_SCHEMA)
    return run_upserts(
        file_stream(spark, source, schema, files_per_batch), table, missed_batch, add_counts,
        join(state_dir, "checkpoint"),
    )


def missed_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-loan late or short payment counts kept up to date as payment rows arrive."""
    return stream_missed_payments(
        spark, table_path(data_dir, INSTALLMENTS), run_dir(spark, "missed-payments-stream")
    )


MISSED_PAYMENTS_STREAM_SQL = MISSED_PAYMENT_COUNTS_SQL


# ---------------------------------------------------------------- latest month per loan


def latest_batch(key: str, extra: dict):
    """Per key in a batch: its latest month, the rows at that month and ``extra`` aggregates
    of those rows (name -> aggregate expression)."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        per_month = (
            batch.where(F.col(key).isNotNull() & F.col("months_balance").isNotNull())
            .groupBy(key, "months_balance")
            .agg(F.count(F.lit(1)).alias("n"), *[agg.alias(name) for name, agg in extra.items()])
        )
        top = per_month.groupBy(key).agg(
            F.max(F.struct("months_balance", "n", *extra.keys())).alias("t")
        )
        return top.select(
            key,
            F.col("t.months_balance").alias("latest_month"),
            F.col("t.n").alias("n_latest_rows"),
            *[F.col(f"t.{name}").alias(name) for name in extra],
        )

    return reduce_batch


def latest_combine(key: str, merge_extra: dict):
    """Keep the later month; on the same month add the row counts and merge the extras."""

    def combine(j: DataFrame) -> DataFrame:
        newer = F.col("old_latest_month").isNull() | (F.col("new_latest_month") > F.col("old_latest_month"))
        same = F.col("new_latest_month") == F.col("old_latest_month")
        out = [
            key,
            F.when(newer | same, F.col("new_latest_month")).otherwise(F.col("old_latest_month")).alias("latest_month"),
            F.when(newer, F.col("new_n_latest_rows"))
            .when(same, F.col("new_n_latest_rows") + F.col("old_n_latest_rows"))
            .otherwise(F.col("old_n_latest_rows"))
            .alias("n_latest_rows"),
        ]
        for name, merge in merge_extra.items():
            out.append(
                F.when(newer, F.col("new_" + name))
                .when(same, merge(F.col("new_" + name), F.col("old_" + name)))
                .otherwise(F.col("old_" + name))
                .alias(name)
            )
        return j.select(*out)

    return combine


def stream_latest_pos_cash(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each loan's latest month, rows at it and their largest days past due, over a stream."""
    schema = spark.read.parquet(source).schema
    table = KeyedSnapshots(spark, join(state_dir, "result"), PREVIOUS_KEY, POS_LATEST_SCHEMA)
    return run_upserts(
        file_stream(spark, source, schema, files_per_batch),
        table,
        latest_batch(PREVIOUS_KEY, {"max_sk_dpd": F.max("sk_dpd")}),
        latest_combine(PREVIOUS_KEY, {"max_sk_dpd": lambda a, b: F.greatest(a, b)}),
        join(state_dir, "checkpoint"),
    )


def latest_pos_cash_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each previous cash loan's latest month and days past due, kept up to date."""
    return stream_latest_pos_cash(spark, table_path(data_dir, POS_CASH), run_dir(spark, "pos-cash-stream"))


LATEST_POS_CASH_STREAM_SQL = """
SELECT p.sk_id_prev, m.mx AS latest_month, COUNT(*) AS n_latest_rows, max(p.sk_dpd) AS max_sk_dpd
FROM pos_cash_balance p
JOIN (SELECT sk_id_prev, max(months_balance) AS mx FROM pos_cash_balance
      WHERE sk_id_prev IS NOT NULL GROUP BY sk_id_prev) m
  ON p.sk_id_prev = m.sk_id_prev AND p.months_balance = m.mx
GROUP BY p.sk_id_prev, m.mx
"""


def stream_latest_bureau_balance(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Each bureau credit's latest month, rows at it and their distinct statuses, over a stream."""
    schema = spark.read.parquet(source).schema
    table = KeyedSnapshots(spark, join(state_dir, "result"), BUREAU_KEY, BUREAU_LATEST_SCHEMA)
    return run_upserts(
        file_stream(spark, source, schema, files_per_batch),
        table,
        latest_batch(BUREAU_KEY, {"statuses": F.array_sort(F.collect_set("status"))}),
        latest_combine(BUREAU_KEY, {"statuses": lambda a, b: F.array_sort(F.array_union(a, b))}),
        join(state_dir, "checkpoint"),
    )


def latest_bureau_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bureau credit's latest reported month and statuses, kept up to date."""
    return stream_latest_bureau_balance(
        spark, table_path(data_dir, BUREAU_BALANCE), run_dir(spark, "bureau-balance-stream")
    )


LATEST_BUREAU_BALANCE_STREAM_SQL = """
SELECT b.sk_id_bureau, m.mx AS latest_month, COUNT(*) AS n_latest_rows,
       list_sort(list_distinct(list(b.status))) AS statuses
FROM bureau_balance b
JOIN (SELECT sk_id_bureau, max(months_balance) AS mx FROM bureau_balance
      WHERE sk_id_bureau IS NOT NULL GROUP BY sk_id_bureau) m
  ON b.sk_id_bureau = m.sk_id_bureau AND b.months_balance = m.mx
GROUP BY b.sk_id_bureau, m.mx
"""

