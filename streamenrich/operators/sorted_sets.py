"""Sorted sets rebuilt from the change feed, as the key-value server holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich.config import materialize
from streamenrich.functions.codecs import utc_date

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits
_MEMBERS = "set_key string, member string, score double, row long, part long"


def snapshot(entries: DataFrame) -> DataFrame:
    """Current score of every (set_key, member): that of its last write by
    (timestamp, partition, offset, pos). Aggregated map-side first, so a hot set or member
    never reaches one reducer whole."""
    last = F.max_by("score", F.struct("timestamp", "partition", "offset", "pos"))
    return (entries.where(F.col("set_key").isNotNull() & F.col("member").isNotNull())
            .groupBy("set_key", "member").agg(last.alias("score")))


def sizes(sets: DataFrame) -> DataFrame:
    """Members, scored members and the score range of every set."""
    return sets.groupBy("set_key").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("score").alias("scored"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"))


def build_rank_index(sets: DataFrame, path: str, rows_per_part: int = 1_000_000) -> None:
    """Write the scored members of all sets in rank order, by (score, member), for ``read_ranks``.

    Members are range-partitioned, so one huge set is split over many parts; each part is a folder of
    its own. A small table counts each set's members in each part.
    """
    spark = sets.sparkSession
    scored = materialize(sets.where(F.col("score").isNotNull()).select("set_key", "member", "score"), "scored")
    order = ["set_key", "score", "member"]
    numbered = (scored.repartitionByRange(max(1, -(-scored.count() // rows_per_part)), *order)
                .sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    numbered.select("*", F.shiftright("row", _ROW_BITS).alias("part")).write.partitionBy("part").parquet(
        f"{path}/members")
    before = Window.partitionBy("set_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    members = spark.read.schema(_MEMBERS).parquet(f"{path}/members")
    counts = members.groupBy("set_key", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    counts.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("below"),
                  F.sum("n").over(Window.partitionBy("set_key")).alias("size")).write.parquet(f"{path}/counts")


def read_ranks(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Members of each set with rank in [start, stop], as 'zrange KEY start stop' lists them; negative
    bounds count from the end (-1 is the last rank). Opens only the parts that hold such ranks."""
    lo, hi = (F.lit(b) + (F.col("size") if b < 0 else F.lit(0)) for b in (start, stop))
    wanted = spark.read.parquet(f"{path}/counts").where(
        (F.col("below") <= hi) & (F.col("below") + F.col("n") > lo)).select(
        "set_key", "part", (F.col("below") - F.col("first")).alias("shift"), lo.alias("lo"), hi.alias("hi"))
    parts = [r.part for r in wanted.select("part").distinct().collect()]
    members = spark.read.schema(_MEMBERS).parquet(f"{path}/members").where(F.col("part").isin(parts))
    pos = F.col("row") + F.col("shift")
    return (members.join(wanted, ["set_key", "part"]).where((pos >= F.col("lo")) & (pos <= F.col("hi")))
            .select("set_key", pos.cast("bigint").alias("pos"), "member", "score"))


def heavy_keys(keys: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Keys holding at least ``share`` of the rows, from a sketch with ``counters`` counters.

    A key's estimate is never too low, and too high by less than 4 / ``counters`` of all rows, so that
    keys with a little less than ``share`` may be among them.
    """
    found = keys.selectExpr(f"approx_top_k(key, {int(2 / share)}, {counters}) AS top", "count(key) AS total")
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("total"))
            .select(F.col("item").alias("key"), F.col("count").alias("approx_records")))


def writes_daily(landed: DataFrame) -> DataFrame:
    """Landed change records per UTC day, kind of write and set name (or key prefix)."""
    kind = (F.when(F.col("n_entries").isNotNull(), "sorted_set")
            .when(F.col("expired_type").isNotNull(), "expiration").otherwise("string"))
    name = F.when(kind == "sorted_set", F.col("set_key")).otherwise(
        F.substring_index("set_key", ":", 1))
    return (landed.groupBy(utc_date("timestamp").alias("write_date"), kind.alias("kind"),
                           F.coalesce(name, F.lit("unknown")).alias("set_key"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("n_entries"), F.lit(0)).cast("bigint").alias("entries")))
