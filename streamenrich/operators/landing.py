"""Landing of raw topic records and taps into typed, deduplicated tables with quarantine.

Landing copies (the same topic, partition and offset landed twice) are removed with a
distinct aggregation that combines map-side, so even a hot group of copies never reaches one
reducer whole. Records re-published at another offset are kept: they are new records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.functions.codecs import (
    decode_base64_text,
    is_json_object,
    iso_utc_timestamp,
    json_field_text,
    parse_json_columns,
    strict_double,
    strict_utf8,
    utc_date,
    utf8_text,
)
from streamenrich.schemas import RISK_EVENT, TYPED_ENVELOPE

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _distinct_records(records: DataFrame) -> DataFrame:
    """Landing copies removed. Records equal in (topic, partition, offset) are identical
    rows, so a distinct over all columns removes them with a map-side hash aggregation."""
    return records.select(*TOPIC_COLUMNS).distinct()


def land_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed change records and the quarantined ones (value null, empty or not an object)."""
    records = _distinct_records(changes).withColumn("_text", utf8_text("value"))
    good = records.where(is_json_object(F.col("_text")))
    typed = parse_json_columns(good, "_text", TYPED_ENVELOPE,
                                   keep=["partition", "offset", "timestamp", "_text"])
    landed = typed.select(
        "partition", "offset", "timestamp",
        decode_base64_text("key").alias("set_key"),
        F.col("existType").alias("exist_type"),
        F.col("value").alias("value_text"),
        F.col("expiredType").alias("expired_type"),
        json_field_text("expiredValue", "_text", "$.expiredValue").alias("expired_value"),
        "ch", "incr",
        F.when(F.col("zSetEntries").isNotNull(), F.size("zSetEntries")).cast("int")
        .alias("n_entries"))
    quarantine = records.where(~is_json_object(F.col("_text"))).select(
        "partition", "offset", "timestamp", "key", "value",
        F.when(F.col("value").isNull(), "null_value")
        .when(F.length("value") == 0, "empty_value")
        .otherwise("not_a_json_object").alias("reason"))
    return landed, quarantine


def check_risk(events: DataFrame) -> DataFrame:
    """Risk records with typed customer, score and risk_date, and a reason when invalid.

    Valid: the value is a UTF-8 JSON object with a non-null customer, a finite numeric score
    (JSON number or numeric string) and a riskDate yyyy-MM-ddTHH:mm:ss[.SSS]Z.
    """
    records = events.withColumn("_text", strict_utf8("value"))
    parsed = parse_json_columns(records, "_text", RISK_EVENT,
                                keep=["topic", "partition", "offset", "timestamp", "key",
                                      "value", "_text"])
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "key", "value", "customer",
        strict_double("score").alias("score"),
        iso_utc_timestamp("riskDate").alias("risk_date"),
        F.when(~is_json_object(F.col("_text")), "unparsable_value")
        .when(F.col("customer").isNull(), "missing_customer")
        .when(strict_double("score").isNull(), "bad_score")
        .when(iso_utc_timestamp("riskDate").isNull(), "bad_risk_date").alias("reason"))


def land_risk(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated, typed, deduplicated risk records and the quarantined ones with a reason."""
    checked = check_risk(_distinct_records(events))
    landed = checked.where(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", "customer", "score", "risk_date")
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "key", "value", "reason")
    return landed, quarantine


def land_taps(taps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct taps with their UTC tap_date, and the taps without a customer.

    Taps are dealt by date and tap_id, as ``append_new`` writes them, and copies are removed where they
    meet: the rows are shuffled once.
    """
    columns = ["tap_id", "test_id", "customer", "step_time", "received_at"]
    parts = int(taps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    landed = taps.where(F.col("customer").isNotNull()).select(
        *columns, utc_date("step_time").alias("tap_date")).repartitionByRange(
        parts, "tap_date", "tap_id").distinct()
    quarantine = taps.where(F.col("customer").isNull()).select(*columns).distinct()
    return landed, quarantine


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str],
               partition_by: Sequence[str] = (), dealt: bool = False) -> None:
    """Append to a Parquet table only the rows whose key it does not hold yet.

    A rerun over the same input therefore adds nothing. The anti-join against the existing
    keys is a shuffle join; adaptive execution broadcasts the key side when it is small. ``dealt`` rows
    lie in ranges of (partition columns, key) already; without existing rows they stay there.
    """
    try:
        existing = spark.read.parquet(path).select(*key)
    except Exception as err:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        existing = None
    new_rows = rows if existing is None else rows.join(existing, list(key), "left_anti")
    if partition_by and not (dealt and existing is None):
        # Range partitioning on (partition columns, key) gives each task a contiguous run of
        # partition values, so files stay few, and still splits one large value over tasks.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        new_rows = new_rows.repartitionByRange(parts, *partition_by, *key)
    writer = new_rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def republished_dedup(changes: DataFrame) -> DataFrame:
    """One row per distinct write: records equal in key and value bytes (null keys equal)
    are one write re-published by the connector; the earliest (partition, offset) is kept.

    The min_by aggregation combines map-side, so a write published many times never
    reaches one reducer whole.
    """
    columns = [c for c in changes.columns]
    first = F.min_by(F.struct(*columns), F.struct("partition", "offset"))
    return (changes.where(F.col("value").isNotNull())
            .groupBy("key", "value").agg(first.alias("_r")).select("_r.*"))
