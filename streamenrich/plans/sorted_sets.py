"""Sorted-set jobs: the server's sets rebuilt from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import scratch_dir
from streamenrich.functions.codecs import utf8_text
from streamenrich.operators import decode, sorted_sets
from streamenrich.operators.landing import land_changes
from streamenrich.sources import read_table


def sorted_set_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_sets.snapshot(decode.decode_changes(read_table(spark, data_dir, "change_feed")))


def sorted_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_sets.sizes(sorted_set_snapshot(spark, data_dir))


def sorted_set_range(spark: SparkSession, data_dir: str, start: int = 0, stop: int = -1
                     ) -> DataFrame:
    """'zrange KEY start stop' over every rebuilt set; 0 -1 lists whole sets."""
    index = scratch_dir(spark, "rank-index")
    sorted_sets.build_rank_index(sorted_set_snapshot(spark, data_dir), index)
    return sorted_sets.read_ranks(spark, index, start, stop)


def approx_heavy_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = (read_table(spark, data_dir, "change_feed")
            .select(utf8_text("key").alias("key")).where(F.col("key").isNotNull()))
    return sorted_sets.heavy_keys(keys)


def feed_writes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_sets.writes_daily(land_changes(read_table(spark, data_dir, "change_feed"))[0])
