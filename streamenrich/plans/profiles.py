"""Profile jobs: latest profiles, history, identities, and customer-level joins."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import materialize, scratch_dir
from streamenrich.operators import assessments, decode, profiles, research, risk
from streamenrich.plans.risk import landed_risk, latest_risk_per_customer, risk_score_trend
from streamenrich.sources import read_table

_ROW = ("partition", "offset", "timestamp")


def complete_profiles_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "change_feed")
    return decode.complete_profiles(decode.decode_profiles(changes, keep=_ROW))


def customer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest complete profile per exact email over the whole change feed."""
    return profiles.latest_profiles(complete_profiles_with_time(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.history(complete_profiles_with_time(spark, data_dir))


def profile_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.field_changes(profile_history(spark, data_dir))


def profile_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode.decode_profiles(read_table(spark, data_dir, "change_feed"))
    return profiles.identity_clusters(spark, decoded.select("email", "phone"))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile, test counts and latest risk score of every known customer."""
    latest = customer_profile_upsert(spark, data_dir)
    summary = assessments.customer_summary(read_table(spark, data_dir, "step_taps"))
    scores = latest_risk_per_customer(spark, data_dir)
    return (latest.join(summary, latest["email"] == summary["customer"], "left")
            .drop("customer")
            .join(scores, latest["email"] == scores["customer"], "left")
            .select("email", "birth_year",
                    F.coalesce("tests", F.lit(0)).cast("bigint").alias("tests"),
                    F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
                    F.col("score").alias("latest_score"),
                    F.col("risk_date").alias("latest_risk_date")))


def risk_rank_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each customer's latest risk score stands among customers born in the same year."""
    latest = customer_profile_upsert(spark, data_dir).select("email", "birth_year")
    scores = latest_risk_per_customer(spark, data_dir)
    known = latest.join(scores, latest["email"] == scores["customer"])
    return risk.rank_among_peers(known).select(
        "email", "birth_year", "score", "risk_date", "peers", "risk_rank", "median_score")


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything known about each person, across all spellings and changes of their email."""
    return profiles.person_records(
        materialize(profile_identity_clusters(spark, data_dir), "clusters"),
        complete_profiles_with_time(spark, data_dir),
        assessments.completed_assessments(read_table(spark, data_dir, "step_taps")),
        risk_score_trend(spark, data_dir))


def completion_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of started tests reaching 30 steps, per customer birth year."""
    tests = (assessments.test_summaries(read_table(spark, data_dir, "step_taps"))
             .where(F.col("customer").isNotNull()))
    latest = customer_profile_upsert(spark, data_dir)
    joined = tests.join(latest, tests["customer"] == latest["email"])
    return (joined.groupBy("birth_year").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count("finished_at").alias("completed"),
        F.count_distinct("email").alias("customers"))
        .withColumn("completion_rate", F.col("completed") / F.col("tests"))
        .select("birth_year", "tests", "completed", "completion_rate", "customers"))


def first_score_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a customer's first complete profile write to their first risk score."""
    first_profile = (complete_profiles_with_time(spark, data_dir).groupBy("email")
                     .agg(F.min("timestamp").alias("first_profile_at")))
    first_score = (landed_risk(spark, data_dir).groupBy("customer")
                   .agg(F.min("risk_date").alias("first_score_at")))
    joined = first_profile.join(first_score, first_profile["email"] == first_score["customer"])
    latency = (F.unix_micros("first_score_at") - F.unix_micros("first_profile_at")) / 1e6
    return joined.select("email", "first_profile_at", "first_score_at",
                         latency.alias("latency_s"))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where new customers get lost between being created in the app and appearing in its risk chart."""
    taps = read_table(spark, data_dir, "step_taps")
    return profiles.onboarding_funnel(complete_profiles_with_time(spark, data_dir), taps,
                                      assessments.completed_assessments(taps), landed_risk(spark, data_dir))


def research_extract(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Every customer's tests and scores over time for researchers, written to the folder ``out``.

    The same ``secret`` gives the same codes for persons in every extract; without one, a random
    secret is used once and forgotten. Rows are ordered by code, so their place tells nothing either.
    """
    rows = research.extract(
        spark, complete_profiles_with_time(spark, data_dir),
        assessments.completed_assessments(read_table(spark, data_dir, "step_taps")),
        landed_risk(spark, data_dir), secret or secrets.token_hex(32))
    out = out or scratch_dir(spark, "research_extract")
    rows.orderBy("person", "test_no").write.parquet(out)
    return spark.read.parquet(out)
