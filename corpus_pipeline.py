"""From raw documents to packed training sequences, stage by stage.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over the table that the one before
it wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import exact, language, mixing, near, packing
from featurelab.llm.storage import documents, saved

#: Words a packing task remembers: half of the default, as its process also holds memory of earlier stages.
REMEMBERED_WORDS = 600_000


#: A key that the stages add to each row, and columns of their own, named so that no other column clashes.
KEY, GROUP, TIMES = "__row_key", "__group", "__times"


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a key of each row, its place in the written input, as ids may be missing or shared."""
    return docs.withColumn(KEY, F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index")))


def _one_of_each(docs: DataFrame, find_copies: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """Of each group of copies, the document with the smallest id; those without an id come last.

    Copies are found and dropped by the key of each row. ``group`` is the column of ``find_copies``
    that names a group by one of its keys.
    """
    keyed = _keyed(docs)
    copies = find_copies(keyed.select(F.col(KEY).alias("doc_id"), "text"))
    groups = copies.select(F.col("doc_id").alias(KEY), F.col(group).alias(GROUP))
    doc_id = F.col("doc_id").cast("bigint")
    first = F.min(F.struct(doc_id.isNull(), doc_id, KEY))[KEY]
    stay = keyed.select(KEY, "doc_id").join(groups, KEY).groupBy(GROUP).agg(first.alias(KEY))
    return keyed.join(stay, KEY, "left_semi").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its language as read from the text; those without any letter go.

    If no document has a language to learn from, all keep theirs as it is. Ids play no part, and other
    columns stay as they are.
    """
    model = language.train(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return lettered
    others = {c: f"__{i}" for i, c in enumerate(docs.columns) if c in ("score", "lang_pred")}
    found = language.predict(lettered.withColumnsRenamed(others), model).withColumn("lang", F.col("lang_pred"))
    return found.drop("score", "lang_pred").withColumnsRenamed({new: c for c, new in others.items()}).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id stays."""
    return _one_of_each(docs, exact.exact_duplicates, "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near copies, the document with the smallest id stays."""
    return _one_of_each(docs, near.near_duplicates, "class_id")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice.

    Documents without words stay once. Rows without an id or with a shared one are taken each by itself.
    """
    keyed = _keyed(docs)
    taken = mixing.mix_sources(keyed.select(F.col(KEY).alias("doc_id"), "text", "source")).where("size > 0")
    times = taken.select(F.col("doc_id").alias(KEY), F.round(F.col("taken") / F.col("size")).cast("int").alias(TIMES))
    repeated = keyed.join(times, KEY, "left")
    copies = F.array_repeat(F.lit(0), F.coalesce(TIMES, F.lit(1)))
    return repeated.withColumn(TIMES, F.explode(copies)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 4096 tokens; tokenizer files are in ``$TOKENIZER_DIR``.

    Every row is packed, and pieces of rows without an id have none.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, remembered_words=REMEMBERED_WORDS)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
