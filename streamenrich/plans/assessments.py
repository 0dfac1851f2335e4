"""Step-test jobs over the landed step_taps table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import materialize
from streamenrich.operators import assessments as A
from streamenrich.plans.risk import landed_risk
from streamenrich.sources import read_table


def taps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_taps")


def completed_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.completed_assessments(taps(spark, data_dir))


def scorable_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.scorable(completed_assessments(spark, data_dir))


def abandoned_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.abandoned_assessments(taps(spark, data_dir))


def step_cadence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.step_cadence(taps(spark, data_dir))


def customer_assessment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_summary(taps(spark, data_dir))


def tap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.tap_sessions(taps(spark, data_dir))


def late_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_taps(taps(spark, data_dir))


def daily_assessment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_counts(taps(spark, data_dir))


def score_to_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed risk score with the completed test it was issued for."""
    return A.attach_to_assessment(landed_risk(spark, data_dir),
                                  scorable_assessments(spark, data_dir))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the app's scoring rule: every scorable test (a customer's fourth completed
    test and later) should receive exactly one risk score. Lists the scorable tests whose
    attached score count differs from one, with that count. A score sent again counts once."""
    tests = materialize(scorable_assessments(spark, data_dir), "scorable")
    attached = (A.attach_to_assessment(landed_risk(spark, data_dir), tests)
                .where(F.col("test_id").isNotNull())
                .groupBy("test_id").agg(F.count_distinct("score", "risk_date").alias("scores")))
    return (tests.join(attached, "test_id", "left")
            .select("test_id", "customer", "finished_at", "assessment_no",
                    F.coalesce("scores", F.lit(0)).alias("scores"))
            .where(F.col("scores") != 1))


def wrong_customer_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed tests with how unlike the customer's other tests each one is: the greatest suspicions
    are probably tests of somebody else, recorded before the next customer was selected."""
    return A.unlike_the_others(A.step_cadence(taps(spark, data_dir))).select("test_id", "customer", "suspicion")
