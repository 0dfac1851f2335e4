"""The chunked ordered sequence equals a plain window over each whole group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamenrich.operators.sequence import ordered_sequence


def test_equals_whole_group_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{rnd.randint(0, 40)}"   # one group holds 2/3 of rows
        rows.append((group, rnd.randint(0, 500), i, float(rnd.randint(-5, 5))))
    df = spark.createDataFrame(rows, "g string, t int, id int, v double")
    got = ordered_sequence(df, ["g"], ["t", "id"], F.floor(F.col("t") / 37),
                           lag=["v"], running_sum=["v"], running_max=["t"])
    w = Window.partitionBy("g").orderBy("t", "id")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("g", "id", F.row_number().over(w).alias("seq"),
                     F.lag("v").over(w).alias("prev_v"), F.sum("v").over(cum).alias("cum_v"),
                     F.max("t").over(cum).alias("max_t"))
    g = {r.id: (r.g, r.seq, r.prev_v, r.cum_v, r.max_t)
         for r in got.select("g", "id", "seq", "prev_v", "cum_v", "max_t").collect()}
    w_ = {r.id: (r.g, r.seq, r.prev_v, r.cum_v, r.max_t) for r in want.collect()}
    assert g == w_
