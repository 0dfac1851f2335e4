"""Encoders: sorted-set writes and risk scores back to their topics' wire formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamenrich.operators import decode, encode
from streamenrich.plans.risk import landed_risk
from streamenrich.sources import read_table


def encode_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    writes = decode.decode_changes(read_table(spark, data_dir, "change_feed"))
    return encode.encode_changes(writes)


def encode_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.encode_risk_events(landed_risk(spark, data_dir))
