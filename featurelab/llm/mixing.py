"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of a source, in shuffled order, form a stream of words that is cut into blocks of
equal length. Slots of the mix are dealt to sources by the golden-ratio sequence, whose points fall
into every interval almost exactly in proportion to its length: the k-th slot of a source takes its
k-th block, and starts again after the last. All of it is DataFrame operations, and running totals
are built from small bins, so a source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import documents as read_documents
from featurelab.llm.storage import saved

#: Words in a block.
BLOCK = 64
#: A source gives each word at most so many times.
MAX_REPEATS = 2
#: Words of the mix for each word of the input.
SHARE = 1.5
WEIGHTS = (3, 1, 2)
#: Bins of a source's shuffled order, and slots in a bin of the schedule.
ORDER_BINS, SLOT_BINS = 1024, 1 << 16
#: The golden ratio's fraction in units of 2^-30.
_PERIOD, _GOLDEN = 1 << 30, 663_608_941
_SOURCE = ("missing", "source_key")


def word_count(text: str) -> Column:
    """Number of words: runs of other characters than space and the controls tab to return."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"), F.lit(0).cast("bigint"))


def _with_start(df: DataFrame, keys: tuple[str, ...], bin_: str, order: list[str], value: str) -> DataFrame:
    """Add ``start``: the total of ``value`` over the rows before this one among those of its keys."""
    before = Window.partitionBy(*keys, bin_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bins = df.groupBy(*keys, bin_).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*keys).orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(*keys, bin_, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = df.withColumn("within", F.coalesce(F.sum(value).over(before), F.lit(0)))
    return within.join(bins, [*keys, bin_]).withColumn("start", F.col("base") + F.col("within")).drop("base", "within")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words of the mix each source should give.

    Sources in code-point order, the missing one last, take the weights in turn and divide
    ``share`` times all words by them. None gives more than ``repeats`` times its words; what is
    above goes to the others by weight. Sources are few: one row each.
    """
    ranked = sizes.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(*_SOURCE)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * float(repeats)
    ranked = ranked.select(*_SOURCE, "source_size", weight.alias("weight"), most.alias("most"))
    # In order of how soon a source is used up, one is capped if its share of what the sooner ones leave is too much.
    soonest = Window.orderBy(F.col("most") / F.col("weight"), *_SOURCE)
    rest = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sooner = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("most").over(sooner), F.lit(0.0))
    ranked = ranked.withColumn("unit", left / F.sum("weight").over(rest))
    capped = F.col("most") <= F.col("weight") * F.col("unit")
    unit = F.min(F.when(~capped, F.struct(F.col("most") / F.col("weight"), *_SOURCE, "unit"))).over(everywhere)["unit"]
    return ranked.select(*_SOURCE, "source_size", F.when(capped, F.col("most")).otherwise(F.col("weight") * unit).alias("target"))


def schedule(targets: DataFrame, slots: int, block: int = BLOCK) -> DataFrame:
    """How often each block of each source is taken: ``(missing, source_key, block, times)``."""
    spark = targets.sparkSession
    order = Window.orderBy(*_SOURCE)
    total = F.sum("target").over(Window.partitionBy())
    below = F.coalesce(F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranges = targets.withColumn("low", below / total).withColumn("high", F.lead("low", 1, 1.0).over(order)).where("high > low")
    cells = 1024
    last = F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))
    ranges = ranges.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), last)))
    point = F.pmod(F.pmod("id", F.lit(_PERIOD)) * _GOLDEN, F.lit(_PERIOD)) / float(_PERIOD)
    dealt = spark.range(slots).withColumn("point", point).withColumn("cell", F.floor(F.col("point") * cells))
    dealt = dealt.join(ranges, "cell").where("low <= point and point < high")
    dealt = dealt.select(*_SOURCE, "source_size", "id", F.floor(F.col("id") / SLOT_BINS).alias("bin"), F.lit(1).alias("one"))
    ranked = _with_start(dealt, _SOURCE, "bin", ["id"], "one")
    blocks = F.ceil(F.col("source_size") / block)
    taken = ranked.where(F.col("start") < blocks * MAX_REPEATS)
    return taken.groupBy(*_SOURCE, F.pmod("start", blocks).alias("block")).agg(F.count("*").alias("times"))


def mix_sources(documents: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target`` of the source and
    ``taken``. The order depends on ids, sizes and the seed alone, so reruns agree. A null text has
    no words; a missing source is a source of its own. Repeated rows are taken one by one.
    """
    key = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_key")
    rows = documents.select("doc_id", "source", word_count("text").alias("size"), F.col("source").isNull().alias("missing"), key)
    rows = saved(rows.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))), "sizes")
    targets = saved(source_targets(rows), "targets")
    total = targets.agg(F.sum("target")).first()[0] or 0
    times = schedule(targets, round(total / block), block)

    rows = rows.withColumn("bin", F.pmod("draw", F.lit(ORDER_BINS)))
    placed = saved(_with_start(rows, _SOURCE, "bin", ["draw", "doc_id", "size"], "size").withColumn("row", F.monotonically_increasing_id()), "placed")
    end = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").select(
        *_SOURCE, "row", "start", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block")
    )
    inside = F.least("end", (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    taken = pieces.withColumn("words", inside).join(times, [*_SOURCE, "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    out = placed.join(taken, "row", "left").join(targets, list(_SOURCE))
    return out.select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources of a folder takes from each document."""
    return mix_sources(read_documents(spark, data_dir)).drop("source")
