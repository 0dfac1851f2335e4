"""Why records vanish from the enriched feed: a reason for every dropped record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.functions.codecs import (
    decode_base64_text,
    is_json_object,
    parse_json_columns,
    strict_utf8,
    utf8_text,
)
from streamenrich.schemas import PROFILE, RISK_EVENT
from pyspark.sql import types as T

_ELEMENTS = T.StructType([T.StructField("zSetEntries", T.ArrayType(T.StructType([
    T.StructField("element", T.StringType())])))])


def change_rejects(changes: DataFrame) -> DataFrame:
    """Change records that yield no birth year, with the first failing step:
    unparsable_value, no_entries, bad_base64, not_a_profile, missing_email,
    missing_birth_day."""
    text = changes.select("partition", "offset", utf8_text("value").alias("_text"))
    parsed = parse_json_columns(text, "_text", _ELEMENTS, keep=["partition", "offset", "_text"])
    element = F.get(F.col("zSetEntries"), 0)["element"]
    payloads = parsed.select("partition", "offset", "_text", "zSetEntries",
                             decode_base64_text(element).alias("_payload"))
    profiles = parse_json_columns(payloads, "_payload", PROFILE,
                                  keep=["partition", "offset", "_text", "zSetEntries",
                                        "_payload"])
    reason = (F.when(~is_json_object(F.col("_text")), "unparsable_value")
              .when(F.coalesce(F.size("zSetEntries"), F.lit(0)) <= 0, "no_entries")
              .when(F.col("_payload").isNull(), "bad_base64")
              .when(~is_json_object(F.col("_payload")), "not_a_profile")
              .when(F.col("email").isNull(), "missing_email")
              .when(F.col("birthDay").isNull(), "missing_birth_day"))
    return (profiles.select(F.lit("change_feed").alias("source"), "partition", "offset",
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def risk_rejects(events: DataFrame, profile_emails: DataFrame) -> DataFrame:
    """Risk records that yield no enriched record: unparsable_value, missing_customer, or
    no_profile when no complete profile has exactly that email."""
    text = events.select("partition", "offset", strict_utf8("value").alias("_text"))
    parsed = parse_json_columns(text, "_text", RISK_EVENT, keep=["partition", "offset", "_text"])
    emails = profile_emails.select(F.col("email").alias("_email")).distinct()
    joined = parsed.join(emails, parsed["customer"] == emails["_email"], "left")
    reason = (F.when(~is_json_object(F.col("_text")), "unparsable_value")
              .when(F.col("customer").isNull(), "missing_customer")
              .when(F.col("_email").isNull(), "no_profile"))
    return (joined.select(F.lit("risk_events").alias("source"), "partition", "offset",
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
