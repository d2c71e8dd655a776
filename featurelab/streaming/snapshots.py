"""A keyed result table updated once per micro-batch and safe to replay.

Each micro-batch writes a complete new version of the table, ``v=<batch id>-<attempt>``, built
from the newest committed version older than the batch and the batch's per-key updates. A
batch that is processed again after a failure (Structured Streaming replays the same batch id
with the same input) writes a fresh attempt from the same predecessor, so every committed
attempt of a batch holds the same rows and no row is counted twice or lost; nothing already
written is deleted. Readers take the newest batch with a committed attempt (Spark writes
``_SUCCESS`` last). A key's row is replaced as a whole when it is updated.

Each version reads and rewrites the whole table, which suits results with one row per loan
written per large micro-batch; a table format with ``MERGE`` support can take the place of
``upsert`` where one is installed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.workspace import exists, join, list_dirs

_PREFIX = "v="


class KeyedSnapshots:
    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema

    def _versions(self) -> list[tuple[int, str]]:
        """Committed versions as ``(batch id, folder name)``, oldest first."""
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith(_PREFIX) and exists(self.spark, join(self.path, name, "_SUCCESS")):
                out.append((int(name[len(_PREFIX):].split("-")[0]), name))
        return sorted(out)

    def _read_version(self, version: tuple[int, str] | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(join(self.path, version[1]))

    def read(self) -> DataFrame:
        """The newest committed version (empty before the first batch)."""
        versions = self._versions()
        return self._read_version(versions[-1] if versions else None)

    def upsert(self, updates: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Write version ``batch_id``: rows of keys not in ``updates`` unchanged, rows of the
        updated keys replaced by ``combine`` of the joined old and new values.

        ``combine`` receives ``updates`` left-joined to the old rows, with old columns prefixed
        ``old_`` and new ones prefixed ``new_``, and returns rows in the table's schema.
        """
        older = [v for v in self._versions() if v[0] < batch_id]
        previous = self._read_version(older[-1] if older else None)
        value_cols = [f.name for f in self.schema.fields if f.name != self.key]
        new = updates.select(self.key, *[F.col(c).alias("new_" + c) for c in value_cols])
        old = previous.select(self.key, *[F.col(c).alias("old_" + c) for c in value_cols])
        changed = combine(new.join(old, self.key, "left"))
        unchanged = previous.join(updates.select(self.key), self.key, "left_anti")
        out = unchanged.unionByName(changed.select(*self.schema.fieldNames()))
        out.write.parquet(join(self.path, f"{_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:12]}"))
