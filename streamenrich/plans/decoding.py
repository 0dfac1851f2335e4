"""Decoding jobs: topic records to text, envelopes, profiles, risk events, birth years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.operators import decode, enrich
from streamenrich.sources import read_table


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_feed")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_events")


def feed_records_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics' records as text key and value, labelled with their source table."""
    parts = [decode.records_as_text(read_table(spark, data_dir, name))
             .select(F.lit(name).alias("source"), "key", "value")
             for name in ("change_feed", "risk_events")]
    return parts[0].unionByName(parts[1])


def parse_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.parse_envelopes(changes(spark, data_dir))


def first_entry_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.first_entry_payloads(changes(spark, data_dir))


def decode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_profiles(changes(spark, data_dir))


def complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.complete_profiles(decode.decode_profiles(changes(spark, data_dir)))


def parse_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.parse_risk_events(events(spark, data_dir))


def customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """(email, birthYear) of every change record holding a complete profile."""
    return decode.birth_years(changes(spark, data_dir))


def customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, score) text of every risk record."""
    return decode.risk_scores(events(spark, data_dir))


def decode_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_changes(changes(spark, data_dir))


def enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every risk score paired with every complete profile of exactly the same email."""
    return enrich.enrich(customer_risk_scores(spark, data_dir),
                         customer_birth_years(spark, data_dir))


def enriched_risk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published records of the enrichment, keyed by customer, as one batch."""
    return enrich.to_records(enrich_scores(spark, data_dir), "customer")
