"""Customer profiles over time: latest profile per email, version history, identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import materialize
from streamenrich.functions.codecs import birth_year, utc_date
from streamenrich.operators.components import connected_components
from streamenrich.operators.sequence import hour_chunk, ordered_sequence

_FIELDS = ["customerName", "phone", "birthDay"]


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per exact email: the fields of its latest write by (timestamp, partition,
    offset). max_by combines map-side, so an email written many times stays cheap.

    ``profiles`` holds complete profiles with timestamp, partition and offset.
    """
    latest = F.max_by(F.struct("customerName", "phone", "birthDay", "timestamp"),
                      F.struct("timestamp", "partition", "offset"))
    return (profiles.groupBy("email").agg(latest.alias("_p"))
            .select("email", F.col("_p.customerName").alias("customer_name"),
                    F.col("_p.phone").alias("phone"), F.col("_p.birthDay").alias("birth_day"),
                    birth_year(F.col("_p.birthDay")).alias("birth_year"),
                    F.col("_p.timestamp").alias("updated_at")))


def history(profiles: DataFrame) -> DataFrame:
    """Version history per email: a write opens a new version unless its name, phone and
    birth day all equal the previous version's; each version is current until the next."""
    writes = profiles.dropDuplicates(["partition", "offset"]).withColumn(
        "fields", F.struct(*_FIELDS))
    order = ["timestamp", "partition", "offset"]
    with_prev = ordered_sequence(writes, ["email"], order, hour_chunk("timestamp"),
                                 lag=["fields"], materialize=True)
    flagged = with_prev.withColumn(
        "opens", F.when(F.col("prev_fields").isNull()
                        | ~F.col("fields").eqNullSafe(F.col("prev_fields")), 1).otherwise(0)
    ).drop("seq", "prev_fields")
    flagged = materialize(flagged, "profile_versions")
    numbered = ordered_sequence(flagged, ["email"], order, hour_chunk("timestamp"),
                                running_sum=["opens"])
    versions = (numbered.where(F.col("opens") == 1)
                .select("email", F.col("cum_opens").cast("int").alias("version"),
                        F.col("fields.customerName").alias("customer_name"),
                        F.col("fields.phone").alias("phone"),
                        F.col("fields.birthDay").alias("birth_day"),
                        F.col("timestamp").alias("valid_from")))
    following = versions.select("email", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["email", "version"], "left")
            .withColumn("is_current", F.col("valid_to").isNull()))


def field_changes(versions: DataFrame) -> DataFrame:
    """One row per field that differs between a version and the one before it."""
    prev = versions.select("email", (F.col("version") + 1).alias("version"),
                           *[F.col(c).alias(f"old_{c}")
                             for c in ("phone", "birth_day", "customer_name")])
    pairs = versions.join(prev, ["email", "version"])
    changes = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"old_{c}").alias("old_value"),
                 F.col(c).alias("new_value"))
        for c in ("phone", "birth_day", "customer_name")]))
    return (pairs.select("email", "version", F.col("valid_from").alias("changed_at"),
                         changes.alias("c"))
            .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
            .select("email", "version", "c.field", "c.old_value", "c.new_value", "changed_at"))


def same_person(email: str) -> Column:
    """An email without case and outer white space, in which spellings of one person's may differ."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def identity_clusters(spark: SparkSession, profiles: DataFrame) -> DataFrame:
    """Connected components of emails linked by a shared non-empty phone or by equal
    normalised (trimmed, lower-cased) email; each labelled with its least email.

    Emails and link keys are the two kinds of nodes of a graph; the emails' prefix sorts first, so
    a component is named by its least email.
    """
    emails = profiles.where(F.col("email").isNotNull())
    norm = same_person("email")
    links = (emails.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
             .select("email", F.concat(F.lit("phone:"), "phone").alias("link"))
             .unionByName(emails.select("email", F.concat(F.lit("email:"), norm).alias("link")))
             .distinct())
    nodes = connected_components(links.select(F.concat(F.lit("email:"), "email").alias("a"),
                                              F.concat(F.lit("link:"), "link").alias("b")))
    labels = nodes.where(F.col("node").startswith("email:")).select(
        F.substring("node", 7, 1 << 30).alias("email"),
        F.substring("component", 7, 1 << 30).alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "email", F.col("label").alias("cluster_id"), "cluster_size")


def person_records(clusters: DataFrame, profiles: DataFrame, tests: DataFrame, scores: DataFrame) -> DataFrame:
    """One row for each cluster of emails: the latest of its profiles, and its tests and scores.

    ``clusters`` is from ``identity_clusters``, ``profiles`` are complete ones with their place in the
    topic, ``tests`` has customer, and ``scores`` customer, risk_date and score. Tests and scores are
    summed up by customer first, so a busy customer is one row in the joins.
    """
    persons = clusters.groupBy("cluster_id").agg(F.count("*").alias("emails"))
    names = clusters.select("cluster_id", same_person("email").alias("name")).distinct()
    latest = (profiles.groupBy("email").agg(F.max(F.struct(
        "timestamp", "partition", "offset", "email", "customerName", "phone", "birthDay")).alias("p"))
        .join(clusters, "email").groupBy("cluster_id").agg(F.max("p").alias("p")))
    done = (tests.groupBy(same_person("customer").alias("name")).agg(F.count("*").alias("completed"))
            .join(names, "name").groupBy("cluster_id").agg(F.sum("completed").alias("completed")))
    scored = (scores.groupBy(same_person("customer").alias("name"))
              .agg(F.count("*").alias("scores"), F.max(F.struct("risk_date", "score")).alias("last"))
              .join(names, "name").groupBy("cluster_id")
              .agg(F.sum("scores").alias("scores"), F.max("last").alias("last")))
    whole = persons
    for part in (latest, done, scored):
        whole = whole.join(part, "cluster_id", "left")
    return whole.select(
        F.col("cluster_id").alias("person_id"), "emails", F.col("p.email").alias("email"),
        F.col("p.customerName").alias("customer_name"), F.col("p.phone").alias("phone"),
        birth_year(F.col("p.birthDay")).alias("birth_year"),
        F.coalesce("completed", F.lit(0)).alias("completed"), F.coalesce("scores", F.lit(0)).alias("scores"),
        F.col("last.score").alias("latest_score"), F.col("last.risk_date").alias("latest_risk_date"))


def onboarding_funnel(profiles: DataFrame, taps: DataFrame, tests: DataFrame, scores: DataFrame,
                      least_tests: int = 4) -> DataFrame:
    """Per month in which customers were created, how many of them reached each further step.

    ``profiles`` has email and timestamp, the others customer. Emails count as one customer without
    their case and outer white space, but the chart shows a score only under the exact email. All four
    inputs are summed up by exact text first, so a busy customer is one row afterwards.
    """
    facts = profiles.select(F.col("email").alias("who"), F.col("timestamp").alias("created"))
    for rows, fact in ((taps, "tap"), (tests, "test"), (scores, "score")):
        facts = facts.unionByName(rows.select(F.col("customer").alias("who"), F.lit(1).alias(fact)),
                                  allowMissingColumns=True)
    exact = facts.groupBy("who").agg(F.min("created").alias("created"), F.count("tap").alias("taps"),
                                     F.count("test").alias("tests"), F.count("score").alias("scores"))
    charted = F.when(F.col("created").isNotNull(), F.col("scores")).otherwise(0)
    people = exact.withColumn("charted", charted).groupBy(same_person("who").alias("name")).agg(
        F.min("created").alias("created"), *(F.sum(c).alias(c) for c in ("taps", "tests", "scores", "charted")))
    steps = {"tested": F.col("taps") > 0, "completed": F.col("tests") > 0,
             "eligible": F.col("tests") >= least_tests, "scored": F.col("scores") > 0,
             "charted": F.col("charted") > 0}
    reached, counts = F.lit(True), []
    for name, step in steps.items():
        reached = reached & step
        counts.append(F.count_if(reached).alias(name))
    month = F.trunc(utc_date("created"), "month")
    return people.where(F.col("created").isNotNull() & F.col("name").isNotNull()).groupBy(
        month.alias("month")).agg(F.count("*").alias("created"), *counts)
