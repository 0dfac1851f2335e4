"""Ordered sequences within a group, computed without putting a whole group in one task.

A window partitioned by a group key sorts each group inside one task, so one hot customer
(the demo account holds a tenth of all taps) would bound the whole job. Here every group is
cut into chunks by a key that never decreases along the order (for time-ordered sequences,
the hour of the first order column). Row numbers, previous values and running sums are taken
inside (group, chunk) windows, and a small table of per-chunk counts, sums and last values,
prefix-summed per group over its chunks, carries them across chunk boundaries. The result is
exact: the same as a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.config import materialize as write_stage

def time_chunk(ts: Column | str, seconds: int) -> Column:
    """Chunk key for sequences ordered by a timestamp: its ``seconds``-wide slot since the
    epoch. Narrow slots bound the rows of one hot group per task; each slot with rows adds
    one row to the per-chunk table."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000))


def hour_chunk(ts: Column | str) -> Column:
    """Hour slots, for sparse per-customer sequences (tests, scores, profile writes)."""
    return time_chunk(ts, 3600)


def ordered_sequence(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    seq: str = "seq",
    lag: Sequence[str] = (),
    running_sum: Sequence[str] = (),
    running_max: Sequence[str] = (),
    materialize: bool = False,
) -> DataFrame:
    """Add, per row, its 1-based position within ``group`` by the ascending ``order``.

    ``chunk`` must not decrease along ``order`` within a group. For each column c in ``lag``
    adds ``prev_c`` (c of the previous row, null for the first); for ``running_sum`` adds
    ``cum_c`` (sum of c up to and including this row); for ``running_max`` adds ``max_c``.
    ``order`` must make the order total, or positions of ties are arbitrary.

    The per-chunk table is an aggregation of the input itself (combined map-side), not of
    the windowed rows, so the full rows are shuffled and sorted once. The input is read
    twice; with ``materialize`` it is first written once as Parquet under the checkpoint
    folder, for inputs that are expensive to recompute.
    """
    group, order = list(group), list(order)
    base = df.withColumn("_chunk", chunk)
    if materialize:
        base = write_stage(base, "sequence_input")
    w_local = Window.partitionBy(*group, "_chunk").orderBy(*order)
    w_cum = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_local", F.row_number().over(w_local))
    for c in lag:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w_local))
    for c in running_sum:
        local = local.withColumn(f"_cum_{c}", F.sum(c).over(w_cum))
    for c in running_max:
        local = local.withColumn(f"_max_{c}", F.max(c).over(w_cum))

    position = F.struct(*order)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.max_by(c, position).alias(f"_last_{c}") for c in lag]
    aggs += [F.sum(c).alias(f"_sum_{c}") for c in running_sum]
    aggs += [F.max(c).alias(f"_chmax_{c}") for c in running_max]
    chunks = base.groupBy(*group, "_chunk").agg(*aggs)

    w_before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    w_chunks = Window.partitionBy(*group).orderBy("_chunk")
    carried = [F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_offset")]
    carried += [F.lag(f"_last_{c}").over(w_chunks).alias(f"_carry_lag_{c}") for c in lag]
    carried += [F.sum(f"_sum_{c}").over(w_before).alias(f"_carry_sum_{c}") for c in running_sum]
    carried += [F.max(f"_chmax_{c}").over(w_before).alias(f"_carry_max_{c}")
                for c in running_max]
    prefix = chunks.select(*group, "_chunk", *carried)

    out = local.join(prefix, on=[*group, "_chunk"], how="inner")
    out = out.withColumn(seq, (F.col("_offset") + F.col("_local")).cast("int"))
    for c in lag:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_local") == 1, F.col(f"_carry_lag_{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    for c in running_sum:
        carry = F.col(f"_carry_sum_{c}")
        local_sum = F.col(f"_cum_{c}")
        out = out.withColumn(f"cum_{c}", F.when(carry.isNull(), local_sum)
                             .when(local_sum.isNull(), carry).otherwise(carry + local_sum))
    for c in running_max:
        out = out.withColumn(f"max_{c}", F.greatest(F.col(f"_carry_max_{c}"), F.col(f"_max_{c}")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])
