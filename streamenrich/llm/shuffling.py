"""Random order for a whole table of documents, written as shards for training.

The first pass scatters the rows by seeded hashes into buckets that fit into memory. The second
shuffles every bucket (Fisher-Yates) and writes it. The order within a shard is that of its buckets,
and of the shuffled rows in each. Nothing is sorted over the whole table.

A row's shard depends on its doc_id and the number of shards alone. Each shard draws a number for the
doc_id, and the largest wins, so that a further shard takes rows from all others and no row moves
between them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import text_bytes

#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 16 << 20
PLACED = ("shard", "bucket", "place")


def shard_of(shards: int, seed: int = 0, id_col: str = "doc_id") -> Column:
    """The shard of a row, from 0: the one whose draw for the row's id is the largest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.col(id_col), F.lit(k)).alias("draw"),
                      F.lit(k).alias("shard")) for k in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def fisher_yates(seed: int) -> Callable[[pa.Table], pa.Table]:
    """Shuffles one bucket. The rows arrive in any order, so they are put in order by their hashes
    first, and a repeated task gives the same result."""
    def shuffle(rows: pa.Table) -> pa.Table:
        number = rows["bucket"][0].as_py()
        order = np.argsort(rows["mark"].to_numpy(), kind="stable").tolist()
        draws = np.random.default_rng([seed, number]).integers(0, np.arange(1, len(order) + 1)).tolist()
        for last in range(len(order) - 1, 0, -1):
            other = draws[last]
            order[last], order[other] = order[other], order[last]
        return rows.drop(["mark"]).take(pa.array(order)).append_column(
            "place", pa.array(np.arange(len(order))))
    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows of ``docs`` with all their columns to ``path``, one folder for each shard, in
    random order, and return them with ``shard``, ``bucket`` and ``place``.

    A null text stays null. Rows without a doc_id share a shard, as equal ids do; within it their
    texts decide the bucket. Repeated rows are all kept. Columns of ``docs`` that are named like the
    three new ones are left out.
    """
    own = [F.col(c) for c in docs.columns if c not in (*PLACED, "mark")]
    per_shard = max(1, -(-text_bytes(docs) // (bucket_bytes * shards)))
    mark = F.xxhash64(F.lit(~seed), "doc_id", "text")
    dealt = docs.select(*own, shard_of(shards, seed).alias("shard"), mark.alias("mark")).withColumn(
        "bucket", F.col("shard") * F.lit(per_shard).cast("long") + F.pmod("mark", F.lit(per_shard)))
    schema = T.StructType([f for f in dealt.schema if f.name != "mark"]).add("place", "long")
    shuffled = dealt.groupBy("bucket").applyInArrow(fisher_yates(seed), schema)
    shuffled.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(placed: DataFrame) -> DataFrame:
    """Written rows with ``slot``: the row's number in its shard, from 0 and without gaps."""
    sizes = placed.groupBy("shard", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return placed.join(starts, "bucket").withColumn("slot", F.col("start") + F.col("place")).drop(
        "start")
