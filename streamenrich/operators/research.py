"""Test results over time for researchers, without anything that tells who a person is."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import materialize
from streamenrich.operators.assessments import attach_to_assessment
from streamenrich.operators.profiles import same_person
from streamenrich.operators.sequence import hour_chunk, ordered_sequence

LEAST_GROUP = 10


def year_groups(persons_by_year: dict[int, int], least: int = LEAST_GROUP) -> list[tuple[int, int, int]]:
    """(year, first year of its group, last year): whole years, upwards, until a group has ``least``
    persons. What is left at the end joins the group before; without one it is left out."""
    groups: list[list[int]] = []
    years: list[int] = []
    held = 0
    for year in sorted(persons_by_year):
        years.append(year)
        held += persons_by_year[year]
        if held >= least:
            groups.append(years)
            years, held = [], 0
    if groups:
        groups[-1] += years
    return [(year, group[0], group[-1]) for group in groups for year in group]


def with_codes(persons: DataFrame, secret: str) -> DataFrame:
    """Add ``person``, a keyed hash of the name. The secret travels to the tasks inside the function;
    as a literal it would stand in query plans, and so in logs."""
    def code(batches):
        for batch in batches:
            codes = [hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest() for name in batch["name"]]
            yield batch.assign(person=pd.Series(codes, index=batch.index, dtype=object))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in persons.schema.fields)
    return persons.mapInPandas(code, f"{schema}, person string")


def extract(spark: SparkSession, profiles: DataFrame, tests: DataFrame, scores: DataFrame, secret: str) -> DataFrame:
    """One row for each completed test of a person whose latest profile has a birth year.

    Times become days since the person's first test, birth years become groups of at least ten
    persons. A test has the first score from its end until the end of the next one.
    """
    tests = materialize(tests.select("test_id", same_person("customer").alias("customer"), "finished_at", "duration_ms")
                        .where(F.col("customer").isNotNull()), "research_tests")
    first = tests.groupBy(F.col("customer").alias("name")).agg(F.min("finished_at").alias("first"))
    latest = profiles.groupBy(same_person("email").alias("name")).agg(
        F.max_by("birthDay", F.struct("timestamp", "partition", "offset")).alias("born"))
    persons = materialize(latest.where(F.col("born").rlike("^[0-9]{4}-")).join(first, "name").select(
        "name", "first", F.substring("born", 1, 4).cast("int").alias("year")), "research_persons")
    # Years have four digits, so there are at most 10,000.
    by_year = {r.year: r["count"] for r in persons.groupBy("year").count().collect()}
    groups = spark.createDataFrame(year_groups(by_year), "year int, year_from int, year_to int")
    known = with_codes(persons.join(F.broadcast(groups), "year").select("name", "first", "year_from", "year_to"), secret)
    numbered = ordered_sequence(tests, ["customer"], ["finished_at", "test_id"], hour_chunk("finished_at"), seq="test_no")
    attached = attach_to_assessment(scores.withColumn("customer", same_person("customer")),
                                    tests.withColumn("assessment_no", F.lit(0)))
    scored = attached.where(F.col("test_id").isNotNull()).groupBy("test_id").agg(
        F.min_by("score", F.struct("risk_date", "partition", "offset")).alias("score"))
    days = F.floor((F.unix_micros("finished_at") - F.unix_micros("first")) / 86_400_000_000).cast("int")
    return (numbered.join(known, F.col("customer") == F.col("name")).join(scored, "test_id", "left")
            .select("person", "year_from", "year_to", "test_no", days.alias("days"), "duration_ms", "score"))
