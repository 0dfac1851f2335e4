"""Jobs of the learned risk-score model: held-out evaluation and scoring of new tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import materialize, scratch_dir
from streamenrich.operators import assessments, model
from streamenrich.plans.risk import landed_risk
from streamenrich.sources import read_table

HOLD_OUT_FROM = "2026-08-01T00:00:00Z"


def _tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed tests with their step rhythm, written once: scoring and features read them."""
    tests = (assessments.test_summaries(read_table(spark, data_dir, "step_taps"))
             .where(F.col("finished_at").isNotNull()))
    return materialize(tests, "completed_tests")


def _scorable(tests: DataFrame) -> DataFrame:
    return assessments.scorable(tests.select(
        "test_id", "customer", "started_at", "finished_at", "duration_ms"))


def _labelled(spark: SparkSession, data_dir: str, tests: DataFrame) -> DataFrame:
    scores = (assessments.attach_to_assessment(landed_risk(spark, data_dir), _scorable(tests))
              .where(F.col("test_id").isNotNull()))
    features = model.recent_test_features(tests)
    return scores.join(features, ["customer", "assessment_no"])


def risk_score_model(spark: SparkSession, data_dir: str, hold_out_from: str = HOLD_OUT_FROM,
                     model_path: str | None = None) -> DataFrame:
    """Fit on scores dated before ``hold_out_from``, save the model, reload it and predict
    every later score: partition, offset, customer, score and predicted."""
    labelled = materialize(_labelled(spark, data_dir, _tests(spark, data_dir)),
                           "labelled_scores")
    cut = F.lit(hold_out_from).cast("timestamp")
    fitted = model.fit(labelled.where(F.col("risk_date") < cut))
    path = model_path or f"{scratch_dir(spark, 'risk_score_model')}/model"
    model.save(fitted, path)
    held_out = labelled.where(F.col("risk_date") >= cut)
    return model.predict(model.load(path), held_out).select(
        "partition", "offset", "customer", "score", "predicted")


def compute_risk_scores(spark: SparkSession, data_dir: str,
                        bounds: tuple[float, float] | None = None) -> DataFrame:
    """A risk score for every scorable test (the customer's fourth completed and later),
    predicted by the model fitted on all published scores, rounded to
    multiples of 0.5 as published scores are. ``bounds`` sets the least and the greatest score;
    by default there are none."""
    tests = _tests(spark, data_dir)
    labelled = materialize(_labelled(spark, data_dir, tests), "labelled_scores")
    fitted = model.fit(labelled)
    scorable = _scorable(tests)
    features = model.recent_test_features(tests)
    rows = scorable.join(features, ["customer", "assessment_no"])
    raw = model.predict(fitted, rows)
    half_points = F.round(F.col("predicted") * 2) / 2
    if bounds:
        half_points = F.greatest(F.least(half_points, F.lit(bounds[1])), F.lit(bounds[0]))
    return raw.select("customer", "test_id", "assessment_no", "finished_at",
                      half_points.alias("score"))
