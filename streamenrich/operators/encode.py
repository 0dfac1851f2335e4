"""Encoders to the topics' wire formats, inverses of the decoders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.functions.codecs import encode_base64_text, utc_iso_millis


def encode_changes(writes: DataFrame) -> DataFrame:
    """Sorted-set writes (set_key, member, score) as change envelopes keyed by set name.

    The envelope carries the base64 key and member (no line breaks), existType NONE, ch and
    incr false, and the one-entry array in both spellings, zSetEntries and zsetEntries.
    """
    writes = writes.where(F.col("set_key").isNotNull() & F.col("member").isNotNull()
                          & F.col("score").isNotNull())
    entries = F.array(F.struct(encode_base64_text("member").alias("element"),
                               F.col("score").cast("double").alias("score")))
    envelope = F.struct(
        encode_base64_text("set_key").alias("key"),
        F.lit("NONE").alias("existType"),
        F.lit(False).alias("ch"),
        F.lit(False).alias("incr"),
        entries.alias("zSetEntries"),
        entries.alias("zsetEntries"))
    return writes.select(F.col("set_key").alias("key"), F.to_json(envelope).alias("value"))


def encode_risk_events(scores: DataFrame) -> DataFrame:
    """Risk scores (customer, score, risk_date) as risk-topic records keyed by customer.

    riskDate is written in UTC as yyyy-MM-ddTHH:mm:ss.SSSZ; score as a JSON number.
    """
    event = F.struct(F.col("customer"), F.col("score").cast("double").alias("score"),
                     utc_iso_millis("risk_date").alias("riskDate"))
    return scores.select(F.col("customer").alias("key"), F.to_json(event).alias("value"))
