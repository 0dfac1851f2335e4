"""Step tests of the balance app: a test is complete at its 30th distinct tap.

Taps are deduplicated by tap_id, then each test's taps are ordered by (step_time, tap_id) in a
window partitioned by test_id; tests are small, so that window is balanced. Everything
ordered per customer goes through the chunked sequence of :mod:`sequence`, since one
customer may hold a large share of all tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.config import materialize
from streamenrich.functions.codecs import utc_date
from streamenrich.operators.sequence import hour_chunk, ordered_sequence, time_chunk

STEPS_TO_COMPLETE = 30


def distinct_taps(taps: DataFrame, *columns: str) -> DataFrame:
    """One row per tap_id with the given columns (all tap columns by default). Copies of a
    tap are identical rows, so a distinct over tap_id and the needed columns removes them
    with a hash aggregation that combines map-side, and the scan reads only those columns."""
    columns = columns or ("test_id", "customer", "step_time", "received_at")
    return taps.select("tap_id", *columns).distinct()


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0


def test_summaries(taps: DataFrame, n: int = STEPS_TO_COMPLETE) -> DataFrame:
    """One row per test: customer, steps, started_at, last_step_at and, if complete,
    finished_at, duration_ms and the gaps between its first n taps.

    customer is that of the test's first tap (by step_time, tap_id) with a non-null customer.
    Taps are shuffled once, by test_id, and sorted by (step_time, tap_id): copies of a tap
    are then adjacent, dense_rank numbers the distinct taps, and a copy is skipped when
    taking gaps, so no separate deduplication pass is needed.
    """
    order = Window.partitionBy("test_id").orderBy("step_time", "tap_id")
    stepped = (taps.select("test_id", "tap_id", "customer", "step_time")
               .withColumn("_step", F.dense_rank().over(order))
               .withColumn("_copy", F.coalesce(F.lag("tap_id").over(order) == F.col("tap_id"),
                                               F.lit(False)))
               .withColumn("_gap", _seconds_between(F.col("step_time"),
                                                    F.lag("step_time").over(order))))
    gap = F.when((F.col("_step") >= 2) & (F.col("_step") <= n) & ~F.col("_copy"), F.col("_gap"))
    tests = stepped.groupBy("test_id").agg(
        F.min_by("customer", F.when(F.col("customer").isNotNull(),
                                    F.struct("step_time", "tap_id"))).alias("customer"),
        F.max("_step").cast("int").alias("steps"),
        F.min("step_time").alias("started_at"),
        F.max("step_time").alias("last_step_at"),
        F.max(F.when(F.col("_step") == n, F.col("step_time"))).alias("finished_at"),
        F.avg(gap).alias("mean_gap_s"),
        F.stddev_samp(gap).alias("sd_gap_s"),
        F.max(gap).alias("max_gap_s"),
    )
    duration = F.when(F.col("finished_at").isNotNull(),
                      F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1000))
    return tests.withColumn("duration_ms", duration.cast("bigint"))


def completed_assessments(taps: DataFrame, n: int = STEPS_TO_COMPLETE) -> DataFrame:
    """Tests with at least n distinct taps: start, finish (n-th tap) and duration."""
    return (test_summaries(taps, n).where(F.col("steps") >= n)
            .select("test_id", "customer", "started_at", "finished_at", "duration_ms"))


def abandoned_assessments(taps: DataFrame, n: int = STEPS_TO_COMPLETE) -> DataFrame:
    """Tests that stopped before their n-th tap, with how many steps they reached."""
    return (test_summaries(taps, n).where(F.col("steps") < n)
            .select("test_id", "customer", "steps", "started_at", "last_step_at"))


def step_cadence(taps: DataFrame, n: int = STEPS_TO_COMPLETE) -> DataFrame:
    """Mean, sample standard deviation and maximum of the n-1 gaps of each complete test."""
    return (test_summaries(taps, n).where(F.col("steps") >= n)
            .select("test_id", "customer", "mean_gap_s", "sd_gap_s", "max_gap_s"))


def scorable(assessments: DataFrame, min_completed: int = 4) -> DataFrame:
    """Number each customer's completed tests by (finished_at, test_id); keep the
    ``min_completed``-th and later, the ones that earn a risk score."""
    numbered = ordered_sequence(
        assessments.where(F.col("customer").isNotNull()),
        group=["customer"], order=["finished_at", "test_id"],
        chunk=hour_chunk("finished_at"), seq="assessment_no", materialize=True)
    return numbered.where(F.col("assessment_no") >= min_completed).select(
        "test_id", "customer", "started_at", "finished_at", "duration_ms", "assessment_no")


def lower_median(values: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Per group, the value at position ceil(n/2) in ascending order, exactly.

    The integer values themselves are the chunks of the ordered sequence, so a hot group is
    spread over its distinct values instead of being sorted in one task.
    """
    ranked = ordered_sequence(values.select(group, value, "test_id"), group=[group],
                              order=[value, "test_id"], chunk=F.col(value), seq="value_pos")
    sizes = values.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    return (ranked.join(sizes, group)
            .where(F.col("value_pos") == F.ceil(F.col("_size") / 2))
            .select(group, F.col(value).alias(name)))


def customer_summary(taps: DataFrame, n: int = STEPS_TO_COMPLETE) -> DataFrame:
    """Per customer: tests started, completed and abandoned, first and last tap, and the
    lower median duration of completed tests."""
    # Written once: three aggregations below read the per-test rows.
    tests = materialize(test_summaries(taps, n).where(F.col("customer").isNotNull()), "tests")
    counts = tests.groupBy("customer").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count(F.col("finished_at")).alias("completed"),
        F.min("started_at").alias("first_test_at"),
        F.max("last_step_at").alias("last_test_at"),
    ).withColumn("abandoned", F.col("tests") - F.col("completed"))
    medians = lower_median(tests.where(F.col("duration_ms").isNotNull()),
                           "customer", "duration_ms", "median_duration_ms")
    return counts.join(medians, "customer", "left").select(
        "customer", "tests", "completed", "abandoned", "first_test_at", "last_test_at",
        "median_duration_ms")


def tap_sessions(taps: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's taps split into sessions wherever consecutive taps are more than
    ``gap_minutes`` apart.

    Taps of one minute (or gap, if that is shorter) are always in one session, so they are summed up
    per minute and test first; only these sums are put in order.
    """
    slot = time_chunk("step_time", max(1e-6, min(60, gap_minutes * 60)))
    slots = materialize(
        taps.where(F.col("customer").isNotNull()).groupBy("customer", slot.alias("slot"), "test_id").agg(
            F.min("step_time").alias("first"), F.max("step_time").alias("last"),
            F.count_distinct("tap_id").alias("taps")), "tap_slots")
    times = slots.groupBy("customer", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("customer").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = times.withColumn("start", F.when(gap.isNull() | (gap > gap_minutes * 60_000_000), F.col("first")))
    sessions = starts.select("customer", "slot", F.max("start").over(order).alias("session_start"))
    return slots.join(sessions, ["customer", "slot"]).groupBy("customer", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("taps").alias("taps"),
        F.count_distinct("test_id").alias("tests"),
    )


def late_taps(taps: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per UTC day of step_time: distinct taps, those received more than ``late_after_s``
    seconds after the tap, and the largest delay."""
    delay = _seconds_between(F.col("received_at"), F.col("step_time"))
    return (distinct_taps(taps, "step_time", "received_at").withColumn("_delay", delay)
            .groupBy(utc_date("step_time").alias("tap_date")).agg(
                F.count(F.lit(1)).alias("taps"),
                F.count(F.when(F.col("_delay") > late_after_s, True)).alias("late_taps"),
                F.max("_delay").alias("max_delay_s")))


def daily_counts(taps: DataFrame, n: int = STEPS_TO_COMPLETE) -> DataFrame:
    """Per UTC day of a test's first tap: tests started, completed and distinct customers."""
    return (test_summaries(taps, n)
            .groupBy(utc_date("started_at").alias("test_date")).agg(
                F.count(F.lit(1)).alias("started"),
                F.count(F.col("finished_at")).alias("completed"),
                F.count_distinct("customer").alias("customers")))


def attach_to_assessment(scores: DataFrame, tests: DataFrame) -> DataFrame:
    """As-of join: each score gets the customer's latest test finished at or before its
    risk_date (ties to the greater test_id); null test columns when there is none.

    Scores and tests are merged into one time-ordered sequence per customer, with a test
    sorting before a score at the same instant; the running maximum of
    (finished_at, test_id, assessment_no) at a score row is the test it was issued for.
    """
    test_rows = tests.select(
        "customer", F.col("finished_at").alias("as_of_time"), F.lit(0).alias("row_kind"),
        F.col("test_id").alias("tie_id"),
        F.struct("finished_at", "test_id", "assessment_no").alias("test"),
        *[F.lit(None).cast(scores.schema[c].dataType).alias(c)
          for c in ("partition", "offset", "score", "risk_date")])
    score_rows = scores.select(
        "customer", F.col("risk_date").alias("as_of_time"), F.lit(1).alias("row_kind"),
        F.lit(None).cast("bigint").alias("tie_id"),
        F.lit(None).cast(test_rows.schema["test"].dataType).alias("test"),
        "partition", "offset", "score", "risk_date")
    merged = ordered_sequence(test_rows.unionByName(score_rows), ["customer"],
                              ["as_of_time", "row_kind", "tie_id", "partition", "offset"],
                              hour_chunk("as_of_time"), running_max=["test"])
    return merged.where(F.col("row_kind") == 1).select(
        "partition", "offset", "customer", "score", "risk_date",
        F.col("max_test.test_id").alias("test_id"),
        F.col("max_test.finished_at").alias("finished_at"),
        F.col("max_test.assessment_no").alias("assessment_no"))


def unlike_the_others(tests: DataFrame, least_tests: int = 3) -> DataFrame:
    """How much the pace of each test differs from that of its customer's other tests (``suspicion``), to
    find tests recorded under the wrong customer.

    ``tests`` has test_id, customer and mean_gap_s. The pace is compared by ratio: a suspicion of 0.7
    means twice, or half, the usual time between steps. Customers with fewer than ``least_tests``
    tests are left out.
    """
    paced = tests.where(F.col("customer").isNotNull()).withColumn(
        "pace", F.log(F.greatest("mean_gap_s", F.lit(0.001))))
    usual = paced.groupBy("customer").agg(F.count("*").alias("n"), F.sum("pace").alias("total")).where(
        F.col("n") >= least_tests)
    others = (F.col("total") - F.col("pace")) / (F.col("n") - 1)
    return paced.join(usual, "customer").withColumn("suspicion", F.abs(F.col("pace") - others)).drop(
        "pace", "n", "total")
