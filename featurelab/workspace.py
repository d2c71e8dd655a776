"""Where jobs keep the tables they write: the shared checkpoint folder of the session.

On a cluster the folder named by ``spark.checkpoint.dir`` is on shared storage, so written
tables survive the loss of any executor. When a local session has no such setting, a fresh
temporary folder is made and registered; on a cluster a missing setting is an error, because a
machine-local folder would not be visible to the other nodes.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurelab-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage so written tables "
        "survive executor loss"
    )


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same for all sessions that set it."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return join(checkpoint_root(spark), "featurelab", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet into a new folder under the checkpoint root and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_together(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``saved`` for several tables at once, so that small writes share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        return dict(zip(frames, pool.map(saved, frames.values(), frames)))


def join(base: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``file:`` or ``hdfs:`` intact."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


__all__ = ["checkpoint_root", "shared_root", "run_dir", "saved", "saved_together", "join", "exists", "list_dirs"]
