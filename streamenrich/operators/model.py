"""A learned risk-score model: the app's scoring rule is not available, so it is fitted.

Features of a scored test are the durations and step rhythm of the customer's four most
recent completed tests up to and including it; all of them finished at or before the test,
so no tap after the score's date is used. A linear model over those features (Spark ML)
is fitted, saved, and reloaded for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.operators.sequence import hour_chunk, ordered_sequence

RECENT_TESTS = 4
FEATURES = [f"duration_{k}" for k in range(RECENT_TESTS)] + ["sd_gap_0", "max_gap_0"]


def recent_test_features(tests: DataFrame) -> DataFrame:
    """Per (customer, assessment_no): durations of that test and the three before it, and
    its step-gap spread and longest pause.

    ``tests`` are completed tests with customer, test_id, finished_at, duration_ms,
    sd_gap_s and max_gap_s. Every test contributes to the rows of itself and its three
    successors, gathered by one aggregation keyed by (customer, assessment_no).
    """
    numbered = ordered_sequence(tests.where(F.col("customer").isNotNull()), ["customer"],
                                ["finished_at", "test_id"], hour_chunk("finished_at"),
                                seq="assessment_no", materialize=True)
    shifted = numbered.select(
        "customer", "duration_ms", "sd_gap_s", "max_gap_s", "assessment_no",
        F.explode(F.sequence(F.lit(0), F.lit(RECENT_TESTS - 1))).alias("k"))
    shifted = shifted.withColumn("target", F.col("assessment_no") + F.col("k"))
    aggs = [F.max(F.when(F.col("k") == k, F.col("duration_ms").cast("double")))
            .alias(f"duration_{k}") for k in range(RECENT_TESTS)]
    aggs += [F.max(F.when(F.col("k") == 0, F.col("sd_gap_s"))).alias("sd_gap_0"),
             F.max(F.when(F.col("k") == 0, F.col("max_gap_s"))).alias("max_gap_0")]
    features = shifted.groupBy("customer", F.col("target").alias("assessment_no")).agg(*aggs)
    return features.dropna(subset=FEATURES)


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit the model on rows holding FEATURES and the label ``score``."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="score", predictionCol="predicted",
                         regParam=0.0),
    ])
    return pipeline.fit(labelled)


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop("features")


def mean_absolute_error(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.abs(F.col("predicted") - F.col("score")))).first()[0]
