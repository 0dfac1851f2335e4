"""Topics as DataFrames of landed records (key, value, topic, partition, offset, timestamp).

Two transports carry a topic:

* ``kafka``: a broker, read and written with Spark's Kafka connector
  (``org.apache.spark:spark-sql-kafka-0-10_2.13`` must be on the classpath).
* ``file``: a Parquet folder (or a single Parquet file) of landed records with binary key and
  value, read and written by Spark's own file source and sink. The file sink is exactly-once.

Both replay a topic from its earliest record by default, or from an offset for each partition.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamenrich.config import table_path
from streamenrich.schemas import TOPIC_RECORD
from streamenrich.sources.files import is_file
from streamenrich.sources.ledger import publisher

EARLIEST = -2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table as a batch DataFrame; Catalyst prunes its columns at the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options for the streaming file source, which rejects single-file paths."""
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}


def from_offsets(starting_offsets: str, topic: str) -> Column | None:
    """Condition for landed records at or after the starting offsets, given as Kafka's connector takes
    them: 'earliest', or JSON like {"topic": {"0": 17, "1": -2}}, where -2 is the earliest record.
    Partitions that are not named are read whole. None if nothing is left out."""
    if starting_offsets == "earliest":
        return None
    if starting_offsets == "latest":
        raise ValueError("landed records can't be read from the latest on: name the offsets")
    starts = {int(p): int(o) for p, o in json.loads(starting_offsets)[topic].items()}
    if any(o < 0 and o != EARLIEST for o in starts.values()):
        raise ValueError("landed records need offsets from 0, or -2 for the earliest")
    found = ~F.col("partition").isin(*starts) if starts else F.lit(True)
    for partition, start in starts.items():
        found = found | (F.col("partition") == partition) & (F.col("offset") >= start)
    return found


def offsets_at(records: DataFrame, topic: str, moment: str) -> str:
    """Starting offsets for a replay from a moment: in each partition the lowest offset of a record
    from then or later, or the next one to come if there is none."""
    late = F.when(F.col("timestamp") >= F.lit(moment).cast("timestamp"), F.col("offset"))
    starts = records.groupBy("partition").agg(
        F.coalesce(F.min(late), F.max("offset") + 1).alias("start")).collect()
    return json.dumps({topic: {str(r.partition): r.start for r in starts}})


def read_topic(
    spark: SparkSession,
    topic: str,
    transport: str = "file",
    path: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    stream: bool = True,
    max_per_trigger: int | None = None,
    schema=TOPIC_RECORD,
) -> DataFrame:
    """Subscribe to one topic, replaying it from ``starting_offsets`` (earliest by default; see
    ``from_offsets``).

    For the file transport ``path`` is the topic's folder or Parquet file and ``topic`` only
    labels it; ``max_per_trigger`` caps files per micro-batch. For Kafka it caps offsets.
    """
    if transport == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if stream and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    if transport != "file":
        raise ValueError(f"unknown transport {transport!r}")
    if path is None:
        raise ValueError("the file transport needs the topic's path")
    wanted = from_offsets(starting_offsets, topic)

    def landed(records: DataFrame) -> DataFrame:
        # A published topic has a folder for each micro-batch, which reads as one more column.
        records = records.select(*schema.names)
        return records if wanted is None else records.where(wanted)

    if not stream:
        return landed(spark.read.schema(schema).parquet(path))
    folder, options = file_source(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return landed(reader.parquet(folder))


def write_topic(
    df: DataFrame,
    topic: str,
    checkpoint: str,
    transport: str = "file",
    path: str | None = None,
    bootstrap_servers: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Publish a stream of (key, value) records, checkpointing offsets and state.

    Kafka delivery is at least once; the file transport shows each micro-batch exactly once. With
    ``partitions`` its records have all columns of a topic, offsets included (see
    :mod:`streamenrich.sources.ledger`); without, only key and value. A column ``headers`` is
    published too, but for the former.
    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"availableNow": True}``;
    the default is Spark's continuous micro-batching.
    """
    headers = ["headers"] if "headers" in df.columns and not partitions else []
    writer = (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value", *headers)
              .writeStream.outputMode("append").option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if transport == "kafka":
        return (writer.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic)
                .start())
    if transport != "file" or path is None:
        raise ValueError("the file transport needs an output path")
    if partitions:
        return writer.foreachBatch(publisher(df.sparkSession, topic, path, checkpoint, partitions)).start()
    return writer.format("parquet").start(path)


def publish(records: DataFrame, path: str) -> None:
    """Append a batch of landed records to a file-transport topic folder.

    This is the file transport's producer: each call adds new files, which a running stream
    over the folder reads as its next portion.
    """
    cols = [c.name for c in TOPIC_RECORD.fields]
    records.select(*cols).write.mode("append").parquet(path)
