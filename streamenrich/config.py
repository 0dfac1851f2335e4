"""Session-level settings the jobs read: where scratch and checkpoint folders live.

Scratch output of a job goes under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never under a machine-local temporary folder. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch tables, read from the session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder for checkpoints")
    root = tempfile.mkdtemp(prefix="streamenrich-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/streamenrich/{name}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under the given paths (a driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return total


def partitions_for(spark: SparkSession, paths: list[str],
                   bytes_per_partition: int = 128 * 1024 * 1024,
                   max_partitions: int = 20_000) -> int:
    """Shuffle (and state) partitions for inputs of this size: one per
    ``bytes_per_partition`` of compressed input, at least the default parallelism and at
    most ``max_partitions`` (each state partition is a store with its own commit)."""
    size = input_bytes(spark, paths)
    wanted = max(spark.sparkContext.defaultParallelism, -(-size // bytes_per_partition))
    return min(wanted, max_partitions)


#: Lets Spark remove a query's shuffle files as soon as it ends, not when its plan is forgotten.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df, name: str = "stage"):
    """Write a DataFrame once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint (the rows survive the loss of any
    executor), but stores them columnar and compressed; later readers prune columns. What was
    shuffled for them is removed once they are written.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)
