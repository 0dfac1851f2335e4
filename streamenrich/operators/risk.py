"""Risk-score analytics over landed risk events: retries, latest scores, trends, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.functions.codecs import iso_utc_timestamp, strict_double, utc_date
from streamenrich.operators.sequence import hour_chunk, ordered_sequence


def dedup_events(parsed: DataFrame) -> DataFrame:
    """Producer retries collapsed: one row per (customer, score text, riskDate) with its
    number of copies and its first (partition, offset). Null scores group together."""
    return (parsed.where(F.col("customer").isNotNull() & F.col("riskDate").isNotNull())
            .groupBy("customer", "score", "riskDate").agg(
                F.count(F.lit(1)).alias("copies"),
                F.min(F.struct("partition", "offset")).alias("_first"))
            .select("customer", "score", "riskDate", "copies",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset")))


def latest_per_customer(landed: DataFrame) -> DataFrame:
    """Each customer's most recent score (greatest risk_date, then partition, offset)."""
    latest = F.max_by(F.struct("score", "risk_date"),
                      F.struct("risk_date", "partition", "offset"))
    return (landed.groupBy("customer")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("scores"))
            .select("customer", F.col("_latest.score").alias("score"),
                    F.col("_latest.risk_date").alias("risk_date"), "scores"))


def score_trend(deduped: DataFrame) -> DataFrame:
    """Every deduplicated numeric score with its predecessor, change and running mean, in
    risk-date order per customer."""
    events = deduped.select(
        "customer", iso_utc_timestamp("riskDate").alias("risk_date"),
        strict_double("score").alias("score"), "first_partition", "first_offset"
    ).where(F.col("risk_date").isNotNull() & F.col("score").isNotNull())
    trend = ordered_sequence(events, ["customer"],
                             ["risk_date", "first_partition", "first_offset"],
                             hour_chunk("risk_date"), lag=["score"], running_sum=["score"],
                             materialize=True)
    return trend.select(
        "customer", "risk_date", "score", "seq", "prev_score",
        (F.col("score") - F.col("prev_score")).alias("delta"),
        (F.col("cum_score") / F.col("seq")).alias("running_mean"))


def history_arrays(trend: DataFrame) -> DataFrame:
    """One row per customer with the risk history as ordered lists, for export.

    The lists are one row per customer by definition. They are sorted in pieces: per
    (customer, hour) chunk first, spread over tasks, and the customer's row only
    concatenates its chunk lists in chunk order.
    """
    pieces = (trend.groupBy("customer", hour_chunk("risk_date").alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("seq", "risk_date", "score")))
                   .alias("piece")))
    hist = (pieces.groupBy("customer")
            .agg(F.array_sort(F.collect_list(F.struct("chunk", "piece"))).alias("_pieces"))
            .select("customer", F.flatten(F.col("_pieces.piece")).alias("_h")))
    return hist.select("customer", F.size("_h").alias("n"),
                       F.col("_h.risk_date").alias("risk_dates"),
                       F.col("_h.score").alias("scores"))


def score_histogram(landed: DataFrame) -> DataFrame:
    """Rows per (UTC month, exact score) with each score's share of its month."""
    month = F.trunc(utc_date("risk_date"), "month")
    counts = landed.groupBy(month.alias("month"), "score").agg(
        F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("month").agg(F.sum("records").alias("_total"))
    return (counts.join(totals, "month")
            .select("month", "score", "records",
                    (F.col("records") / F.col("_total")).alias("share")))


def approx_daily_customers(landed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact rows and an estimate of distinct customers.

    A DataSketches HLL sketch per day, merged map-side: small days stay in its list and set
    modes, which count exactly, and large ones get about 0.8% relative error at lgK 14.
    """
    sketch = F.hll_sketch_agg("customer", lg_config_k)
    return (landed.groupBy(utc_date("risk_date").alias("risk_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(sketch).alias("approx_customers")))


def late_records(landed: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Records published more than ``late_after_s`` seconds after their risk date."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("risk_date")) / 1_000_000.0
    return (landed.withColumn("delay_s", delay).where(F.col("delay_s") > late_after_s)
            .select("partition", "offset", "customer", "score", "risk_date", "timestamp",
                    "delay_s"))


def hourly_scores(landed: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Scores per UTC clock hour of risk date, counting only rows published within
    ``lateness_hours`` of their risk date (what a watermarked stream keeps)."""
    on_time = landed.where(F.col("timestamp") <= F.col("risk_date")
                           + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    return (on_time.groupBy(F.window("risk_date", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("scores"),
        F.count_distinct("customer").alias("customers"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "scores", "customers", "mean_score", "min_score", "max_score"))


def rank_among_peers(scores: DataFrame, group: str = "birth_year") -> DataFrame:
    """Each row's place among those with the same ``group``: peers (their number), risk_rank (1 for the
    greatest score, equal scores share one) and median_score (the lower median).

    Scores come in half points, so a group is ranked by its few different scores, however many
    rows it has.
    """
    counts = scores.groupBy(group, "score").agg(F.count("*").alias("n"))
    same = Window.partitionBy(group)
    upwards = same.orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"peers": F.sum("n").over(same), "below": F.sum("n").over(upwards)})
    middle = F.when(F.col("below") >= F.ceil(F.col("peers") / 2), F.col("score"))
    places = ranked.select(group, "score", "peers", (F.col("peers") - F.col("below") + 1).alias("risk_rank"),
                           F.min(middle).over(same).alias("median_score"))
    return scores.join(places, [group, "score"])


def population_daily(landed: DataFrame) -> DataFrame:
    """Mean of all customers' standing scores on each UTC day, and how many got worse or better.

    A customer's score stands until a newer one replaces it. Only days with new scores change the
    totals, so these changes are added up by day and carried over the calendar; customers are never
    multiplied by days. Scores in half points add up exactly.
    """
    daily = landed.groupBy("customer", utc_date("risk_date").alias("day")).agg(
        F.max_by("score", F.struct("risk_date", "partition", "offset")).alias("score"))
    # One row for each of a customer's days, so a busy customer's window stays short.
    before = F.lag("score").over(Window.partitionBy("customer").orderBy("day"))
    changes = daily.withColumn("before", before).groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("new"),
        F.sum(F.col("score") - F.coalesce("before", F.lit(0.0))).alias("change"),
        F.count_if(F.col("score") > F.col("before")).alias("worse"),
        F.count_if(F.col("score") < F.col("before")).alias("better"))
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(changes, "day", "left").withColumn("customers", F.sum("new").over(so_far))
            .select("day", "customers", (F.sum("change").over(so_far) / F.col("customers")).alias("mean_score"),
                    F.coalesce("worse", F.lit(0)).alias("worse"), F.coalesce("better", F.lit(0)).alias("better")))


def rises(scores: DataFrame, least: float = 5.0, days: int = 30) -> DataFrame:
    """Scores at least ``least`` above the customer's usual one: the mean of their scores of an earlier
    risk date, at most ``days`` days back. Without such scores there is no usual one.

    ``scores`` has customer, risk_date and score, each once. A score enters the running total right after
    its own instant and leaves it ``days`` later, so one ordered pass finds every mean, and a busy
    customer is spread over tasks. Scores in half points add up exactly.
    """
    def steps(when, order, sign):
        return F.struct(when.alias("at"), F.lit(order).alias("order"), (F.col("score") * sign).alias("total"),
                        F.lit(sign).cast("long").alias("n"))

    leaves = F.timestamp_micros(F.unix_micros("risk_date") + days * 86_400_000_000)
    events = scores.select("customer", "risk_date", "score", F.inline(F.array(
        steps(F.col("risk_date"), 0, 0), steps(F.col("risk_date"), 1, 1), steps(leaves, 1, -1))))
    judged = ordered_sequence(events, ["customer"], ["at", "order", "risk_date", "score"], hour_chunk("at"),
                              running_sum=["total", "n"]).where("order = 0")
    usual = F.try_divide("cum_total", "cum_n")
    return judged.select("customer", "risk_date", "score", usual.alias("usual_score"),
                         (F.col("score") - usual).alias("rise")).where(F.col("rise") >= least)
