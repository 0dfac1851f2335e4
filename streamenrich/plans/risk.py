"""Risk-score jobs over the landed risk_events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamenrich.operators import decode, risk
from streamenrich.operators.landing import land_risk
from streamenrich.sources import read_table


def landed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed, deduplicated risk records (see land_risk_events)."""
    return land_risk(read_table(spark, data_dir, "risk_events"))[0]


def risk_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.dedup_events(decode.parse_risk_events(read_table(spark, data_dir, "risk_events")))


def latest_risk_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.latest_per_customer(landed_risk(spark, data_dir))


def risk_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.score_trend(risk_events_dedup(spark, data_dir))


def risk_history_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.history_arrays(risk_score_trend(spark, data_dir))


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.score_histogram(landed_risk(spark, data_dir))


def approx_daily_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.approx_daily_customers(landed_risk(spark, data_dir))


def late_risk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.late_records(landed_risk(spark, data_dir))


def population_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the seniors as a whole get steadier: the mean of their standing scores, day by day."""
    return risk.population_daily(landed_risk(spark, data_dir))
