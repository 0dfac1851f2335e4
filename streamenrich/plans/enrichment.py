"""Enrichment jobs beyond the flagship feed: typed, bounded, latest-profile and audit views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.functions.codecs import birth_year, iso_utc_timestamp, strict_double, utc_date
from streamenrich.operators import decode, enrich, rejects
from streamenrich.plans.decoding import enrich_scores
from streamenrich.plans.profiles import customer_profile_upsert
from streamenrich.plans.views import register_views
from streamenrich.sources import read_table

_VALID_BIRTH_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _scores(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return decode.parse_risk_events(read_table(spark, data_dir, "risk_events"),
                                    keep=("partition", "offset", "timestamp", *keep))


def _years(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.birth_years(read_table(spark, data_dir, "change_feed"),
                              keep=("partition", "offset", "timestamp"))


def typed_enriched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched pairs with score as DOUBLE, birth year as INT and risk date as timestamp.

    Texts are converted before the join, once for each record and not for each pair.
    """
    scores = _scores(spark, data_dir).select(
        "customer", strict_double("score").alias("score"),
        iso_utc_timestamp("riskDate", millis_only=False).alias("risk_date"))
    year = F.when(F.col("birthYear").rlike(r"^[0-9]{1,4}$"), F.col("birthYear").cast("int"))
    years = _years(spark, data_dir).select("email", year.alias("birthYear"))
    return enrich.enrich_pairs(scores, years, []).select(
        "customer", "score", "email", F.col("birthYear").alias("birth_year"), "risk_date")


def latest_profile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each risk record with the birth year of its customer's latest complete profile."""
    latest = customer_profile_upsert(spark, data_dir).select("email", "birth_year")
    scores = _scores(spark, data_dir)
    return (scores.join(latest, scores["customer"] == latest["email"])
            .select("partition", "offset", "customer", "score", "email", "birth_year"))


def bounded_state_enrichment(spark: SparkSession, data_dir: str, days_before: int = 30,
                             days_after: int = 1) -> DataFrame:
    """Pairs whose profile write lies from ``days_before`` days before to ``days_after``
    days after the score's publication, bounds included."""
    scores = _scores(spark, data_dir).select("customer", "score",
                                             F.col("timestamp").alias("score_ts"))
    years = _years(spark, data_dir).select("email", "birthYear",
                                           F.col("timestamp").alias("profile_ts"))

    def within(s, p):
        return ((p["profile_ts"] >= s["score_ts"] - F.expr(f"INTERVAL {days_before} DAYS"))
                & (p["profile_ts"] <= s["score_ts"] + F.expr(f"INTERVAL {days_after} DAYS")))

    return (enrich.enrich_pairs(scores, years, ["profile_ts"], condition=within)
            .select("customer", "score", "email", "birthYear"))


def late_profile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched pairs whose profile was published after the score it enriches."""
    scores = _scores(spark, data_dir).select("customer", "score",
                                             F.col("timestamp").alias("score_ts"))
    years = _years(spark, data_dir).select("email", "birthYear",
                                           F.col("timestamp").alias("profile_ts"))
    pairs = enrich.enrich_pairs(scores, years, ["profile_ts"],
                                condition=lambda s, p: p["profile_ts"] > s["score_ts"])
    lag = (F.unix_micros("profile_ts") - F.unix_micros("score_ts")) / 1e6
    return pairs.select("customer", "score", "email", "birthYear", "score_ts", "profile_ts",
                        lag.alias("lag_seconds"))


def enrichment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "change_feed")
    events = read_table(spark, data_dir, "risk_events")
    emails = decode.birth_years(changes).select("email")
    return rejects.change_rejects(changes).unionByName(rejects.risk_rejects(events, emails))


def scores_without_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers with no complete profile of exactly that email, and whether one
    matches after trimming and lower-casing."""
    scores = (decode.risk_scores(read_table(spark, data_dir, "risk_events"))
              .where(F.col("customer").isNotNull())
              .groupBy("customer").agg(F.count(F.lit(1)).alias("scores")))
    emails = decode.birth_years(read_table(spark, data_dir, "change_feed")).select("email")
    exact = emails.distinct()
    near = emails.select(F.lower(F.trim("email")).alias("_near")).distinct()
    missing = scores.join(exact, scores["customer"] == exact["email"], "left_anti")
    return (missing.join(near, F.lower(F.trim(missing["customer"])) == near["_near"], "left")
            .select("customer", "scores", F.col("_near").isNotNull().alias("near_match")))


def customers_without_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails with a complete profile that no risk record names yet."""
    years = _years(spark, data_dir).groupBy("email").agg(
        F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("profile_writes"))
    customers = (decode.risk_scores(read_table(spark, data_dir, "risk_events"))
                 .where(F.col("customer").isNotNull()).select("customer").distinct())
    return years.join(customers, years["email"] == customers["customer"], "left_anti")


def risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched scores per birth-year text: records, customers, mean, min and max."""
    pairs = enrich_scores(spark, data_dir).withColumn("_score", strict_double("score"))
    return (pairs.where(F.col("_score").isNotNull()).groupBy("birthYear").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("customer").alias("customers"),
        F.avg("_score").alias("mean_score"),
        F.min("_score").alias("min_score"),
        F.max("_score").alias("max_score")))


def approx_score_quantiles_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of typed enriched scores per birth decade.

    percentile_approx merges bounded sketches map-side; accuracy 10000 bounds the rank
    error by a hundredth of a percent of each decade's records.
    """
    typed = typed_enriched_scores(spark, data_dir).where(
        F.col("score").isNotNull() & F.col("birth_year").isNotNull())
    decade = (F.col("birth_year") - F.col("birth_year") % 10).alias("decade")
    q = F.percentile_approx("score", [0.5, 0.9], 10000)
    return (typed.groupBy(decade).agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("decade", "records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def invalid_birth_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete profiles whose birthDay is not a real yyyy-MM-dd calendar date."""
    profiles = decode.complete_profiles(decode.decode_profiles(
        read_table(spark, data_dir, "change_feed")))
    valid = (F.col("birthDay").rlike(_VALID_BIRTH_DAY)
             & F.try_to_date("birthDay", "yyyy-MM-dd").isNotNull())
    return (profiles.where(~valid)
            .select("partition", "offset", "email", "birthDay",
                    birth_year("birthDay").alias("birth_year_output")))


def profile_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile question asked as SQL text over named views of the decoded topics.

    Identifiers resolve case-insensitively: birthday names the birthDay column.
    """
    register_views(read_table(spark, data_dir, "change_feed"),
                   read_table(spark, data_dir, "risk_events"))
    return spark.sql(COMPLETE_PROFILES_SQL)


# The profile console job's question, over the decoded-profiles view.
COMPLETE_PROFILES_SQL = (
    "select email, birthDay from CustomerRecords where email is not null and birthday is not null"
)


def late_score_alerts(spark: SparkSession, data_dir: str, late_after_s: int = 86_400) -> DataFrame:
    """Per UTC day of the score's publication: score records whose customer had no complete profile
    until more than ``late_after_s`` seconds (a day) later, and how many customers they concern.
    These are the scores the app's chart showed late."""
    first = _years(spark, data_dir).groupBy("email").agg(F.min("timestamp").alias("first_ts"))
    scores = _scores(spark, data_dir).select("customer", "timestamp")
    waited = F.unix_micros("first_ts") - F.unix_micros("timestamp")
    late = scores.join(first, F.col("customer") == F.col("email")).where(
        waited > late_after_s * 1_000_000)
    return (late.groupBy(utc_date("timestamp").alias("score_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("customer").alias("customers")))
