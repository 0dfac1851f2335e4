"""Decoders for the two topics: change envelopes, profiles and risk events.

Each function maps a DataFrame of landed topic records (batch or streaming) to a DataFrame, so
the same plan runs over tables and over Structured Streaming. Dirty records never fail a job:
malformed JSON, bad base64 and invalid UTF-8 become nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamenrich.functions.codecs import (
    birth_year,
    decode_base64_text,
    entries_with_number_text,
    first_element,
    json_field_text,
    parse_json_columns,
    strict_double,
    strict_utf8,
    utf8_text,
)
from streamenrich.schemas import ENRICHED, ENVELOPE, PROFILE, RISK_EVENT

# Only what the first-entry decoders read from an envelope: the key and each entry's element.
_FIRST_ENTRY_ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("zSetEntries", T.ArrayType(T.StructType([
        T.StructField("element", T.StringType()),
    ]))),
])

# What the whole-feed decoder reads: the key and each entry's element and score.
_ENTRIES_ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("zSetEntries", T.ArrayType(T.StructType([
        T.StructField("element", T.StringType()),
        T.StructField("score", T.StringType()),
    ]))),
])

_RECORD_ID = ("partition", "offset")


def records_as_text(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key and value bytes as UTF-8 text (U+FFFD for invalid sequences), metadata dropped."""
    return records.select(*keep, utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def parse_envelopes(changes: DataFrame, keep: Sequence[str] = _RECORD_ID) -> DataFrame:
    """The eight declared envelope fields of each change record, names case-sensitive.

    A JSON number in a text field (entry scores, ch, expiredValue) keeps its written digits, and a
    string is kept as it is.
    The lower-case copy of the entry array is not read.
    """
    # The envelope has fields named key and value itself, so the record's text gets a name of its own.
    parsed = parse_json_columns(changes.withColumn("_text", utf8_text("value")), "_text", ENVELOPE,
                                [*keep, "_text"])
    return parsed.withColumns({
        "zSetEntries": entries_with_number_text("zSetEntries", "_text", "$.zSetEntries"),
        "ch": json_field_text("ch", "_text", "$.ch"),
        "expiredValue": json_field_text("expiredValue", "_text", "$.expiredValue"),
    }).drop("_text")


def first_entry_payloads(changes: DataFrame, keep: Sequence[str] = _RECORD_ID) -> DataFrame:
    """The envelope key (still base64) and the first entry's member decoded to text.

    The payload is null when the value does not parse, the array is missing or empty, or the
    element is not valid base64 or UTF-8. Later entries are ignored.
    """
    parsed = parse_json_columns(changes, utf8_text("value"), _FIRST_ENTRY_ENVELOPE, keep)
    first = first_element("zSetEntries")
    return parsed.select(*keep, "key", decode_base64_text(first).alias("payload"))


def decode_profiles(changes: DataFrame, keep: Sequence[str] = _RECORD_ID) -> DataFrame:
    """The four profile fields of each change record's first-entry payload, unfiltered."""
    payloads = first_entry_payloads(changes, keep)
    return parse_json_columns(payloads, "payload", PROFILE, keep)


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with both email and birthDay present; the set name is not tested."""
    return profiles.where(F.col("email").isNotNull() & F.col("birthDay").isNotNull())


def birth_years(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(email, birthYear) of every change record that decodes to a complete profile."""
    profiles = complete_profiles(decode_profiles(changes, keep))
    return profiles.select(*keep, "email", birth_year("birthDay").alias("birthYear"))


def parse_risk_events(events: DataFrame, keep: Sequence[str] = _RECORD_ID) -> DataFrame:
    """customer, score and riskDate text of each risk record.

    A JSON number score keeps its written digits as text; invalid UTF-8 or a value that is not
    a JSON object gives a row of nulls.
    """
    parsed = parse_json_columns(events.withColumn("_text", strict_utf8("value")), "_text",
                                RISK_EVENT, [*keep, "_text"])
    return parsed.withColumn("score", json_field_text("score", "_text", "$.score")).drop("_text")


def risk_scores(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(customer, score) text of every risk record, malformed records as null rows."""
    return parse_risk_events(events, keep).select(*keep, "customer", "score")


def enriched_records(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")
                     ) -> DataFrame:
    """Key and fields of each record of the enriched feed, all text, as a consumer reads them."""
    text = records_as_text(records, keep).withColumnRenamed("value", "_text")
    return parse_json_columns(text, "_text", ENRICHED, [*keep, "key"])


def decode_changes(changes: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp")
                   ) -> DataFrame:
    """One row per entry of every change record: set key, position, member and score.

    set_key and member are base64-decoded to UTF-8 (null where that fails); score is a DOUBLE,
    null when missing or not numeric. Records without entries give no row.
    """
    parsed = parse_json_columns(changes, utf8_text("value"), _ENTRIES_ENVELOPE, keep)
    exploded = parsed.select(*keep, "key", F.posexplode("zSetEntries").alias("pos", "entry"))
    return exploded.select(
        *keep,
        decode_base64_text("key").alias("set_key"),
        F.col("pos").cast("int").alias("pos"),
        decode_base64_text(F.col("entry.element")).alias("member"),
        strict_double(F.col("entry.score")).alias("score"),
    )
