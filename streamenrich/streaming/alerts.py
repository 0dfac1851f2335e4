"""Warnings about customers whose risk score has risen, each sent once and never revised.

A score is judged once no earlier one can still arrive: records come in the order of their
timestamps, and a score sent later than the lateness bound is ignored. Between micro-batches the
scores that still matter lie in a table, which each micro-batch writes anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.operators.landing import check_risk
from streamenrich.operators.risk import rises
from streamenrich.sources.files import exists, move, names_in

SCORES = "customer string, risk_date timestamp, score double"
LONG_AGO = -(1 << 62)
ALERTS = f"{SCORES}, usual_score double, rise double"


def kept_scores(spark: SparkSession, checkpoint: str, epoch: int | None = None) -> tuple[DataFrame, int | None]:
    """Scores that a micro-batch, or the last one, has kept, and the risk date in microseconds before
    which all are judged."""
    root = f"{checkpoint.rstrip('/')}/alert-scores"
    found = {int(n.split("_")[1]): n for n in names_in(spark, root) if n.startswith("after_")}
    name = found.get(max(found, default=-1) if epoch is None else epoch)
    if name is None:
        return spark.createDataFrame([], SCORES), None
    return spark.read.schema(SCORES).parquet(f"{root}/{name}"), int(name.split("_")[2])


def since(scores: DataFrame, micros: int | None) -> DataFrame:
    return scores if micros is None else scores.where(F.unix_micros("risk_date") >= micros)


def alerts_writer(output: str, checkpoint: str, least: float, days: int, lateness_hours: int,
                  ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that takes risk records and appends the alerts that have become final.

    A micro-batch's alerts are moved to their place last. If it is repeated, it starts from what the
    one before it has left, so none is lost or sent twice.
    """
    root = f"{checkpoint.rstrip('/')}/alert-scores"

    def update(batch: DataFrame, epoch: int) -> None:
        spark, target = batch.sparkSession, f"{output.rstrip('/')}/batch={epoch}"
        if exists(spark, target):
            return
        draft = f"{root}/drafts/{uuid.uuid4().hex}"
        on_time = F.col("timestamp") <= F.col("risk_date") + F.expr(f"INTERVAL {lateness_hours} HOURS")
        kept, judged = kept_scores(spark, checkpoint, epoch - 1)
        latest = batch.agg(F.unix_micros(F.max("timestamp"))).first()[0]
        final = max(LONG_AGO if x is None else x for x in (
            judged, None if latest is None else latest - lateness_hours * 3_600_000_000))
        new = check_risk(batch).where(F.col("reason").isNull() & on_time).select(
            "customer", "risk_date", (F.col("score") + 0.0).alias("score"))
        kept.unionByName(new).distinct().write.parquet(f"{draft}/known")
        known = spark.read.schema(SCORES).parquet(f"{draft}/known")
        ready = known.where(F.unix_micros("risk_date") < final)
        since(rises(ready, least, days), judged).write.parquet(f"{draft}/alerts")
        since(known, final - days * 86_400_000_000).write.parquet(f"{draft}/kept")
        if not exists(spark, f"{root}/after_{epoch}_{final}"):
            move(spark, f"{draft}/kept", f"{root}/after_{epoch}_{final}")
        move(spark, f"{draft}/alerts", target)

    return update
