"""Streaming jobs run as bounded catch-up replays over landed topic tables.

Each job streams its topics from the earliest record with an availableNow trigger into a
fresh folder under the session's checkpoint folder, waits for it, and returns what the sink
holds as a batch DataFrame. The jobs that decode, enrich or answer SQL text run against Kafka as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import partitions_for, scratch_dir, table_path
from streamenrich.operators import assessments, decode, risk
from streamenrich.operators.landing import land_risk
from streamenrich.sources import offsets_at, read_table, read_topic
from streamenrich.sources.files import exists
from streamenrich.streaming import jobs
from streamenrich.streaming.alerts import ALERTS, kept_scores, since
from streamenrich.streaming.console import batch_store, cell, print_stream
from streamenrich.streaming.open_tests import open_taps
from streamenrich.streaming.sql import sql_stream
from streamenrich.streaming.tables import read_latest

CATCH_UP = {"availableNow": True}
#: Scores of one customer that a task may join.
HEAVY_SCORES = 10_000
#: Joins that one SQL text may be spread over.
MOST_PORTIONS = 16
#: Partitions of the output topic.
OUTPUT_PARTITIONS = 6
WHOM_TO_PHONE = """select r.customer, r.score, r.riskDate, p.customerName, p.phone
from customerrisk r join CUSTOMERRECORDS p on r.CUSTOMER = p.Email"""


def customer_birth_years_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "birth_years_stream")
    q = jobs.birth_years_stream(spark, table_path(data_dir, "change_feed"), f"{run}/out",
                                f"{run}/checkpoint", CATCH_UP)
    jobs.await_done(q)
    return spark.read.parquet(f"{run}/out")


def customer_risk_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "risk_scores_stream")
    q = jobs.risk_scores_stream(spark, table_path(data_dir, "risk_events"), f"{run}/out",
                                f"{run}/checkpoint", CATCH_UP)
    jobs.await_done(q)
    return spark.read.parquet(f"{run}/out")


def _run_feed(spark: SparkSession, data_dir: str, run: str, **options) -> str:
    """The flagship job caught up over both whole topics; the folder of its output."""
    inputs = [table_path(data_dir, "change_feed"), table_path(data_dir, "risk_events")]
    q = jobs.risk_feed_stream(spark, *inputs, f"{run}/out", f"{run}/checkpoint", CATCH_UP,
                              state_partitions=partitions_for(spark, inputs), split_heavy=HEAVY_SCORES,
                              **options)
    jobs.await_done(q)
    return f"{run}/out"


def enriched_risk_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship streaming job, caught up over both whole topics into a folder."""
    return spark.read.parquet(_run_feed(spark, data_dir, scratch_dir(spark, "risk_feed")))


def _published_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records published to the app's topic with partitions and offsets, read back from the
    earliest one on."""
    out = _run_feed(spark, data_dir, scratch_dir(spark, "risk_topic"), partitions=OUTPUT_PARTITIONS)
    return read_topic(spark, "fall-risks", path=out, stream=False)


def risk_feed_topic_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that the enriched feed delivers to its output topic. Against a broker the same job
    runs with transport 'kafka' (at least once)."""
    return decode.records_as_text(_published_feed(spark, data_dir))


def risk_feed_kafka_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output topic as the app's chart reads it: each record's place, key and text fields."""
    return decode.enriched_records(_published_feed(spark, data_dir))


def risk_feed_replay(spark: SparkSession, data_dir: str, moment: str = "2026-08-01T00:00:00Z") -> DataFrame:
    """Enriched records published again for the scores from a moment on, with each score's place.

    Profiles are read from the earliest on, so that old ones still match.
    """
    start = offsets_at(read_table(spark, data_dir, "risk_events"), "risk-scores", moment)
    out = _run_feed(spark, data_dir, scratch_dir(spark, "risk_replay"), events_from=start, headers=True)
    records = spark.read.parquet(out)
    place = [F.get(F.col("headers"), i)["value"].cast("string") for i in range(2)]
    return decode.enriched_records(records.select(
        place[0].cast("int").alias("partition"), place[1].cast("long").alias("offset"), "key", "value"
    ), keep=("partition", "offset")).drop("key")


def score_portions(spark: SparkSession, data_dir: str, most_scores: int = HEAVY_SCORES) -> int:
    """Portions of the scores such that one holds about ``most_scores`` of the busiest customer; each
    costs a join of its own, so there are at most MOST_PORTIONS."""
    busiest = read_table(spark, data_dir, "risk_events").groupBy("key").count().agg(F.max("count")).first()[0]
    return min(MOST_PORTIONS, -(-(busiest or 1) // most_scores))


def stream_views_sql(spark: SparkSession, data_dir: str, text: str = WHOM_TO_PHONE) -> DataFrame:
    """The answer to SQL text over live views of both topics; here, whom to phone about each score."""
    run = scratch_dir(spark, "views_sql")
    changes, events = (read_topic(spark, name, path=table_path(data_dir, table)) for name, table in (
        ("redis-server", "change_feed"), ("risk-scores", "risk_events")))
    inputs = [table_path(data_dir, name) for name in ("change_feed", "risk_events")]
    # Another text may sum up events, which can't be done in portions.
    portions = score_portions(spark, data_dir) if text == WHOM_TO_PHONE else 1
    with jobs.query_settings(spark, partitions_for(spark, inputs)):
        q = sql_stream(changes, events, text, f"{run}/out", f"{run}/checkpoint", CATCH_UP, portions=portions)
    jobs.await_done(q)
    return spark.read.parquet(f"{run}/out")


def _printed(spark: SparkSession, decoded: DataFrame, name: str) -> DataFrame:
    """Run a console job over a decoded stream and return all its rows, printed or not."""
    out = f"{scratch_dir(spark, name)}/out"
    jobs.await_done(print_stream(decoded, CATCH_UP, name, batch_store(out)))
    if not exists(spark, out):
        return spark.createDataFrame([], decoded.schema)
    return spark.read.schema(decoded.schema).parquet(out).select(*decoded.columns)


def customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile console job: email and birth year of every complete profile, printed as they
    arrive."""
    src = read_topic(spark, "redis-server", path=table_path(data_dir, "change_feed"))
    return _printed(spark, decode.birth_years(src), "birth_years_console")


def customer_birth_years_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile console job's rows, with each text as a printed cell shows it."""
    rows = customer_birth_years(spark, data_dir)
    return rows.select("email", "birthYear", cell("email").alias("email_cell"),
                       cell("birthYear").alias("birthYear_cell"))


def customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk console job: customer and score of every risk record, printed as they arrive."""
    src = read_topic(spark, "risk-scores", path=table_path(data_dir, "risk_events"))
    return _printed(spark, decode.risk_scores(src), "risk_scores_console")


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both console jobs one after the other, for watching by eye; returns the profile rows."""
    customer_risk_scores(spark, data_dir)
    return customer_birth_years(spark, data_dir)


def sorted_set_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "sorted_sets_stream")
    path = table_path(data_dir, "change_feed")
    q = jobs.sorted_sets_stream(spark, path, f"{run}/table", f"{run}/checkpoint", CATCH_UP,
                                state_partitions=partitions_for(spark, [path]))
    jobs.await_done(q)
    return read_latest(spark, f"{run}/table").select("set_key", "member", "score")


def _final_watermark(query) -> str | None:
    """The event-time watermark a finished query ended with, as ISO text, if it had one."""
    progress = query.lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark")
    return None if watermark in (None, "1970-01-01T00:00:00.000Z") else watermark


def completed_assessments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed tests streamed as taps arrive, tolerating a day of lateness.

    At the end of a bounded replay no further taps can come, so the completed tests that still wait for
    late ones are added.
    """
    run = scratch_dir(spark, "completed_tests_stream")
    path = table_path(data_dir, "step_taps")
    q = jobs.completed_tests_stream(spark, path, f"{run}/out", f"{run}/checkpoint",
                                    trigger=CATCH_UP,
                                    state_partitions=partitions_for(spark, [path]))
    jobs.await_done(q)
    waiting = assessments.completed_assessments(open_taps(spark, f"{run}/checkpoint"))
    if not exists(spark, f"{run}/out"):
        return waiting
    return spark.read.parquet(f"{run}/out").select(*waiting.columns).unionByName(waiting)


def risk_scores_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly risk-score windows from the watermarked stream, with the end-of-replay drain
    over the hours from just before the final watermark on."""
    run = scratch_dir(spark, "hourly_scores_stream")
    path = table_path(data_dir, "risk_events")
    q = jobs.hourly_scores_stream(spark, path, f"{run}/out", f"{run}/checkpoint",
                                  trigger=CATCH_UP, state_partitions=partitions_for(spark, [path]))
    jobs.await_done(q)
    landed = land_risk(read_table(spark, data_dir, "risk_events"))[0]
    watermark = _final_watermark(q)
    if watermark is not None:
        cutoff = F.date_trunc("hour", F.lit(watermark).cast("timestamp")) - F.expr(
            "INTERVAL 1 HOUR")
        landed = landed.where(F.col("risk_date") >= cutoff)
    return drain_pending(spark, risk.hourly_scores(landed), run, "window_start")


def drain_pending(spark: SparkSession, final: DataFrame, run: str, key: str) -> DataFrame:
    """Write the rows of ``final`` that a finished bounded stream in ``run`` has not written,
    and return everything written.

    A watermarked stream holds back its last groups until the lateness bound passes; when
    the input is known to be complete they are final. They go to a folder of their own
    (``run``/drained), since the stream's folder lists only the files its sink committed.
    """
    streamed = spark.read.parquet(f"{run}/out")
    final.join(streamed.select(key), key, "left_anti").write.parquet(f"{run}/drained")
    drained = spark.read.parquet(f"{run}/drained")
    return streamed.unionByName(drained.select(*streamed.columns))


def customer_profile_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-profile table maintained by merging each micro-batch of the change feed
    into a persistent, email-bucketed table; older writes never replace newer ones."""
    run = scratch_dir(spark, "profile_upsert_stream")
    path = table_path(data_dir, "change_feed")
    q = jobs.profiles_upsert_stream(spark, path, f"{run}/table", f"{run}/checkpoint", CATCH_UP,
                                    state_partitions=partitions_for(spark, [path]))
    jobs.await_done(q)
    return read_latest(spark, f"{run}/table").select(
        "email", "customer_name", "phone", "birth_day", "birth_year", "updated_at")


def bounded_state_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores enriched only with profile writes published within 30 days before to 1 day
    after them, as a watermarked stream-stream join that drops older state."""
    run = scratch_dir(spark, "bounded_feed")
    inputs = [table_path(data_dir, "change_feed"), table_path(data_dir, "risk_events")]
    q = jobs.bounded_feed_stream(spark, *inputs, f"{run}/out", f"{run}/checkpoint",
                                 trigger=CATCH_UP, state_partitions=partitions_for(spark, inputs))
    jobs.await_done(q)
    return spark.read.parquet(f"{run}/out")


def risk_alerts(spark: SparkSession, data_dir: str, rise: float = 5.0, days: int = 30) -> DataFrame:
    """Alerts about scores well above what the customer's have lately been, from the stream of scores.

    The landed topic is complete, so the scores of its last day, which the stream still holds, are judged
    at the end."""
    run = scratch_dir(spark, "risk_alerts")
    jobs.await_done(jobs.risk_alerts_stream(spark, table_path(data_dir, "risk_events"), f"{run}/out",
                                            f"{run}/checkpoint", rise, days, trigger=CATCH_UP))
    kept, judged = kept_scores(spark, f"{run}/checkpoint")
    since(risk.rises(kept, rise, days), judged).write.parquet(f"{run}/drained")
    parts = [f"{run}/{name}" for name in ("out", "drained") if exists(spark, f"{run}/{name}")]
    alerts = [spark.read.schema(ALERTS).parquet(part) for part in parts]
    return alerts[0] if len(alerts) == 1 else alerts[0].select(*alerts[1].columns).unionByName(alerts[1])
