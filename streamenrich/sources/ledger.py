"""Publishing to a file-transport topic with partitions and offsets, as a broker gives them.

Records with equal keys share a partition, and a partition's offsets have no gaps. The next offset of
each partition stands in a ledger inside the publishing job's checkpoint, with one entry for each
micro-batch. A micro-batch appears in the topic all at once, as a folder that is moved there when it
is complete. If a job stops in between and repeats its last micro-batch, that one either lies in the
topic already or gets the offsets that it would have had.

A topic has one publishing job at a time. A job with a new checkpoint goes on after the records that the
topic holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich.schemas import TOPIC_RECORD
from streamenrich.sources.files import exists, move, names_in, remove_own

LEDGER = "topic_partition int, next_offset long"
ROWS = "key binary, value binary, topic_partition int"
#: Lets a task write to this many partitions at once; with fewer, Spark sorts its rows first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """All records of a published topic, from the earliest on."""
    return spark.read.schema(TOPIC_RECORD).parquet(path).select(*TOPIC_RECORD.names)


def publisher(spark: SparkSession, topic: str, path: str, checkpoint: str, partitions: int
              ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that publishes each micro-batch of (key, value) to the topic in
    ``path``, unless it is there already.

    Rows are numbered where they lie: each task's rows of a partition get a range of offsets of
    their own, so that a partition with one busy key is written by many tasks. A row's number is its
    place in a file that the task writes for that partition, which takes no sort.
    """
    ledger, path = f"{checkpoint.rstrip('/')}/ledger", path.rstrip("/")
    # Folders of the topic carry the name of the ledger that they were published with.
    own = next((n for n in names_in(spark, ledger) if n.startswith("job-")), None)
    if own is None:
        own = f"job-{uuid.uuid4().hex}"
        start = spark.createDataFrame([], LEDGER)
        if names_in(spark, path):
            start = read_published(spark, path).groupBy(F.col("partition").alias("topic_partition")).agg(
                (F.max("offset") + 1).alias("next_offset"))
        start.coalesce(1).write.parquet(f"{ledger}/{own}")

    def publish(records: DataFrame, epoch: int) -> None:
        session = records.sparkSession
        target = f"{path}/batch={own}-{epoch}"
        if exists(session, target):
            return
        draft = f"{ledger}/drafts/{uuid.uuid4().hex}"
        key = F.col("key").cast("binary")
        # Written first, since a second look at the micro-batch could find its rows in another order.
        open_files = session.conf.get(OPEN_FILES)
        session.conf.set(OPEN_FILES, str(partitions))
        try:
            records.select(
                key.alias("key"), F.col("value").cast("binary").alias("value"),
                F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("topic_partition")
            ).write.partitionBy("topic_partition").parquet(f"{draft}/rows")
        finally:
            session.conf.set(OPEN_FILES, open_files)
        rows = session.read.schema(ROWS).parquet(f"{draft}/rows").select(
            "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
        before = session.read.schema(LEDGER).parquet(
            f"{ledger}/after-{epoch - 1}" if epoch else f"{ledger}/{own}")
        sizes = rows.groupBy("topic_partition", "file").agg(F.count("*").alias("size"))
        earlier = Window.partitionBy("topic_partition").orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1)
        starts = sizes.join(before, "topic_partition", "left").select(
            "topic_partition", "file", "size",
            (F.coalesce("next_offset", F.lit(0)) + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .alias("start"))
        if not exists(session, f"{ledger}/after-{epoch}"):
            ends = starts.select("topic_partition", (F.col("start") + F.col("size")).alias("next_offset"))
            before.unionByName(ends).groupBy("topic_partition").agg(
                F.max("next_offset").alias("next_offset")).coalesce(1).write.parquet(f"{draft}/after")
            move(session, f"{draft}/after", f"{ledger}/after-{epoch}")
        rows.join(F.broadcast(starts.drop("size")), ["topic_partition", "file"]).select(
            "key", "value", F.lit(topic).alias("topic"), F.col("topic_partition").alias("partition"),
            (F.col("start") + F.col("place")).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")
        ).write.parquet(f"{draft}/records")
        move(session, f"{draft}/records", target)
        remove_own(session, draft)

    return publish
