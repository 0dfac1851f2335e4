"""Streaming jobs over topics; each starts a StreamingQuery writing to a folder or console.

All of them read their topics from the earliest record and take sources, sinks and
checkpoint folders as arguments. ``trigger`` is any DataStreamWriter trigger, e.g.
``{"availableNow": True}`` for a bounded catch-up run or ``{"processingTime": "10 seconds"}``;
the default is continuous micro-batching.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamenrich.functions.codecs import birth_year
from streamenrich.operators import decode, enrich
from streamenrich.operators.landing import check_risk
from streamenrich.schemas import STEP_TAP
from streamenrich.sources.files import exists, move
from streamenrich.sources.topics import file_source, read_topic, write_topic
from streamenrich.streaming.alerts import alerts_writer
from streamenrich.streaming.console import print_stream
from streamenrich.streaming.open_tests import final_tests_writer
from streamenrich.streaming.tables import latest_writer


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def query_settings(spark: SparkSession, state_partitions: int | None = None,
                   rocksdb: bool = False, latest_watermark: bool = False):
    """Session settings for starting one streaming query, restored afterwards.

    A started query keeps a copy of the session's settings, so these apply to it alone.
    ``state_partitions`` sets the shuffle and state-store partitions, which a checkpoint
    fixes at its first batch; ``rocksdb`` keeps state in RocksDB on local disk instead of
    the executor heap, for state that outgrows memory (also fixed by the checkpoint).
    ``latest_watermark`` lets the latest of several watermarks hold, not the earliest.
    """
    wanted = {}
    if latest_watermark:
        wanted["spark.sql.streaming.multipleWatermarkPolicy"] = "max"
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    if rocksdb:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    saved = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _to_folder(df: DataFrame, out: str, checkpoint: str, trigger: dict | None,
               name: str | None = None, state_partitions: int | None = None,
               rocksdb: bool = False) -> StreamingQuery:
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    with query_settings(df.sparkSession, state_partitions, rocksdb):
        return writer.start(out)


def _foreach_batch(df: DataFrame, merge, checkpoint: str, trigger: dict | None,
                   state_partitions: int | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    with query_settings(df.sparkSession, state_partitions):
        return writer.start()


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a bounded (availableNow) query; fail if it errs or, with a time limit,
    does not finish in time."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def birth_years_stream(spark: SparkSession, changes: str, out: str | None, checkpoint: str | None,
                       trigger: dict | None = None, transport: str = "file",
                       bootstrap_servers: str | None = None,
                       starting_offsets: str = "earliest",
                       topic: str = "redis-server",
                       max_per_trigger: int | None = None) -> StreamingQuery:
    """Decode every change record into (email, birthYear) as it arrives. ``out`` None prints each
    micro-batch to the console instead of writing a folder; such a job needs no ``checkpoint`` and
    starts over on every run.
    ``max_per_trigger`` caps each micro-batch (offsets for Kafka, files for folders), so a
    replay from the earliest record does not take the whole backlog in one batch."""
    src = read_topic(spark, topic, transport, path=changes,
                     bootstrap_servers=bootstrap_servers, starting_offsets=starting_offsets,
                     max_per_trigger=max_per_trigger)
    years = decode.birth_years(src)
    if out is None:
        return print_stream(years, trigger, "birth_years_console")
    return _to_folder(years, out, checkpoint, trigger, "birth_years")


def risk_scores_stream(spark: SparkSession, events: str, out: str | None, checkpoint: str | None,
                       trigger: dict | None = None, transport: str = "file",
                       bootstrap_servers: str | None = None,
                       starting_offsets: str = "earliest",
                       topic: str = "risk-scores",
                       max_per_trigger: int | None = None) -> StreamingQuery:
    """Decode every risk record into (customer, score) text as it arrives; see
    ``birth_years_stream`` for ``max_per_trigger``."""
    src = read_topic(spark, topic, transport, path=events,
                     bootstrap_servers=bootstrap_servers, starting_offsets=starting_offsets,
                     max_per_trigger=max_per_trigger)
    scores = decode.risk_scores(src)
    if out is None:
        return print_stream(scores, trigger, "risk_scores_console")
    return _to_folder(scores, out, checkpoint, trigger, "risk_scores")


def heavy_in_topics(scores: DataFrame, years: DataFrame, most_scores: int, checkpoint: str
                    ) -> DataFrame:
    """Heavy customers of both topics as they stand when a job first starts. They are kept in its
    checkpoint, since join state is dealt by them."""
    spark, path = scores.sparkSession, f"{checkpoint.rstrip('/')}/heavy-customers"
    if not exists(spark, path):
        draft = f"{path}-{uuid.uuid4().hex}"
        enrich.heavy_customers(scores, years, most_scores).coalesce(1).write.parquet(draft)
        move(spark, draft, path)
    return spark.read.parquet(path)


def risk_feed_stream(spark: SparkSession, changes: str, events: str, output: str,
                     checkpoint: str, trigger: dict | None = None, transport: str = "file",
                     bootstrap_servers: str | None = None, output_topic: str = "fall-risks",
                     changes_topic: str = "redis-server", events_topic: str = "risk-scores",
                     state_partitions: int | None = None, rocksdb: bool = False,
                     split_heavy: int | None = None, starting_offsets: str = "earliest",
                     max_per_trigger: int | None = None, events_from: str | None = None,
                     partitions: int | None = None, headers: bool = False) -> StreamingQuery:
    """The flagship job: join every score to every complete profile of the same email and
    publish keyed JSON records.

    A stream-stream inner join with no watermark keeps both sides as state (in the state
    store, checkpointed with the offsets), so a score waits for a profile published any time
    later. Restarting from the same checkpoint resumes offsets and join state; the file
    sink then writes nothing twice, while Kafka delivery is at least once.

    ``split_heavy`` is the number of one customer's scores that a task may join. The records of both
    topics are counted when the job first starts, and those of customers with more are dealt over
    several state partitions. ``events_from`` gives starting offsets of
    the scores alone, for a replay. ``partitions`` lands the output with offsets (see
    ``write_topic``), and ``headers`` adds the partition and offset of each record's score.
    """
    def topic(name, path, offsets, stream=True):
        return read_topic(spark, name, transport, path=path, bootstrap_servers=bootstrap_servers,
                          starting_offsets=offsets, stream=stream,
                          max_per_trigger=max_per_trigger)

    events_from = events_from or starting_offsets
    changes_df, events_df = (topic(changes_topic, changes, starting_offsets),
                             topic(events_topic, events, events_from))
    heavy = None
    if split_heavy:
        # The risk topic's key is the customer, so its values need not be parsed to count them.
        keys = decode.records_as_text(topic(events_topic, events, events_from, False))
        heavy = heavy_in_topics(keys.select(F.col("key").alias("customer")), decode.birth_years(
            topic(changes_topic, changes, starting_offsets, False)), split_heavy, checkpoint)
        heavy = heavy if heavy.head(1) else None
    place = ("partition", "offset")
    scores = decode.risk_scores(events_df, place if heavy is not None or headers else ())
    years = decode.birth_years(changes_df, place if heavy is not None else ())
    records = enrich.risk_feed(scores, years, collapse_profiles=False, heavy=heavy, headers=headers)
    with query_settings(spark, state_partitions, rocksdb):
        return write_topic(records, output_topic, checkpoint, transport, path=output,
                           bootstrap_servers=bootstrap_servers, trigger=trigger,
                           query_name="risk_feed", partitions=partitions)


def bounded_feed_stream(spark: SparkSession, changes: str, events: str, output: str,
                        checkpoint: str, days_before: int = 30, days_after: int = 1,
                        trigger: dict | None = None, state_partitions: int | None = None,
                        rocksdb: bool = False, disorder_minutes: int = 10) -> StreamingQuery:
    """Enrich scores only with profile writes published from ``days_before`` days before to
    ``days_after`` days after the score. Watermarks on both publication times let Spark
    drop join state older than those bounds. Records may come up to ``disorder_minutes`` out of
    order."""
    changes_df = read_topic(spark, "redis-server", path=changes)
    events_df = read_topic(spark, "risk-scores", path=events)
    years = (decode.birth_years(changes_df, keep=["timestamp"])
             .withColumnRenamed("timestamp", "profile_ts")
             .withWatermark("profile_ts", f"{disorder_minutes} minutes"))
    scores = (decode.risk_scores(events_df, keep=["timestamp"])
              .withColumnRenamed("timestamp", "score_ts")
              .withWatermark("score_ts", f"{disorder_minutes} minutes"))
    joined = scores.join(years, F.expr(
        f"customer = email AND profile_ts >= score_ts - INTERVAL {days_before} DAYS "
        f"AND profile_ts <= score_ts + INTERVAL {days_after} DAYS"), "inner")
    return _to_folder(joined.select("customer", "score", "email", "birthYear"), output,
                      checkpoint, trigger, "bounded_feed", state_partitions, rocksdb)


def sorted_sets_stream(spark: SparkSession, changes: str, table: str, checkpoint: str,
                       trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep the rebuilt sorted sets current: each micro-batch's entries are merged into a
    persistent (set_key, member) table, the last write by (timestamp, partition, offset,
    pos) winning whatever order the batches arrive in."""
    src = read_topic(spark, "redis-server", path=changes)
    entries = decode.decode_changes(src).where(
        F.col("set_key").isNotNull() & F.col("member").isNotNull()
    ).select("set_key", "member", "score",
             F.struct("timestamp", "partition", "offset", "pos").alias("written"))

    merge = latest_writer(spark, table, ["set_key", "member"], "written", checkpoint)
    return _foreach_batch(entries, merge, checkpoint, trigger, state_partitions)


def profiles_upsert_stream(spark: SparkSession, changes: str, table: str, checkpoint: str,
                           trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Merge each micro-batch's complete profiles into the latest-profile table by email."""
    src = read_topic(spark, "redis-server", path=changes)
    profiles = decode.complete_profiles(decode.decode_profiles(
        src, keep=("partition", "offset", "timestamp")))
    rows = profiles.select(
        "email", F.col("customerName").alias("customer_name"), "phone",
        F.col("birthDay").alias("birth_day"), birth_year("birthDay").alias("birth_year"),
        F.col("timestamp").alias("updated_at"),
        F.struct("timestamp", "partition", "offset").alias("written"))

    merge = latest_writer(spark, table, ["email"], "written", checkpoint)
    return _foreach_batch(rows, merge, checkpoint, trigger, state_partitions)


def completed_tests_stream(spark: SparkSession, taps: str, output: str, checkpoint: str,
                           lateness_hours: int = 24, n: int = 30,
                           trigger: dict | None = None, state_partitions: int | None = None,
                           disorder_minutes: int = 10) -> StreamingQuery:
    """Emit each completed test once, when no tap that could still count can change it.

    Taps received more than ``lateness_hours`` after they were tapped are ignored. Taps are read
    in the order they were received, give or take ``disorder_minutes``, so a test is final once
    the last tap received is ``lateness_hours`` and the disorder later than its n-th tap. An unfinished
    test waits for further taps however long its pauses are.
    """
    folder, options = file_source(spark, taps)
    src = spark.readStream.schema(STEP_TAP).options(**options).parquet(folder)
    return _foreach_batch(src, final_tests_writer(output, checkpoint, n, lateness_hours, disorder_minutes),
                          checkpoint, trigger, state_partitions)


def hourly_scores_stream(spark: SparkSession, events: str, output: str, checkpoint: str,
                         lateness_hours: int = 24, trigger: dict | None = None,
                         state_partitions: int | None = None, rocksdb: bool = False
                         ) -> StreamingQuery:
    """Scores per clock hour of risk date, each hour written once after the lateness bound
    passes. Rows published more than ``lateness_hours`` after their risk date are ignored;
    the watermark on risk_date trails by that bound, so every counted row is kept. Risk dates
    that lie ahead of their publication are counted but do not move the watermark.

    Distinct customers per hour come from a first aggregation per (hour, customer), chained
    with a second per hour, both finalised by the same watermark.
    """
    src = read_topic(spark, "risk-scores", path=events)
    checked = check_risk(src).where(F.col("reason").isNull())
    on_time = checked.where(F.col("timestamp") <= F.col("risk_date")
                            + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    ahead = F.col("risk_date") > F.col("timestamp")
    # Rows ahead of their time get a watermark that trails too far to ever be the latest.
    on_time = (on_time.where(~ahead).withWatermark("risk_date", f"{lateness_hours} hours")
               .unionByName(on_time.where(ahead).withWatermark("risk_date", "1000000 days"))
               .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    per_customer = on_time.groupBy(F.window("risk_date", "1 hour").alias("w"), "customer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"),
        F.min("score").alias("lo"), F.max("score").alias("hi"))
    hourly = per_customer.groupBy(F.window(F.window_time("w"), "1 hour").alias("w")).agg(
        F.sum("n").alias("scores"), F.count(F.lit(1)).alias("customers"),
        (F.sum("total") / F.sum("n")).alias("mean_score"),
        F.min("lo").alias("min_score"), F.max("hi").alias("max_score"))
    out = hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "scores", "customers", "mean_score", "min_score", "max_score")
    with query_settings(spark, latest_watermark=True):
        return _to_folder(out, output, checkpoint, trigger, "hourly_scores", state_partitions,
                          rocksdb)


def risk_alerts_stream(spark: SparkSession, events: str, output: str, checkpoint: str, rise: float = 5.0,
                       days: int = 30, lateness_hours: int = 24, trigger: dict | None = None,
                       max_per_trigger: int | None = None) -> StreamingQuery:
    """Append an alert for each score that is ``rise`` or more above the customer's usual one of the last
    ``days`` days, once no earlier score can still arrive. Records have to come in the order of their
    timestamps; scores published more than ``lateness_hours`` after their risk date are ignored."""
    return _foreach_batch(read_topic(spark, "risk-scores", path=events, max_per_trigger=max_per_trigger),
                          alerts_writer(output, checkpoint, rise, days, lateness_hours), checkpoint, trigger)
