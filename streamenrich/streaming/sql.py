"""SQL text over the live topics, run as a continuous query.

The text may use the views RedisSortedSet (parsed change envelopes), CustomerRecords (decoded profiles) and
CustomerRisk (risk events); names of views and columns ignore case.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamenrich.plans.views import register_views
from streamenrich.sources.files import exists, move, names_in
from streamenrich.streaming.console import print_stream

ANSWER = "answer"


def sql_stream(changes: DataFrame, events: DataFrame, text: str, out: str | None = None,
               checkpoint: str | None = None, trigger: dict | None = None,
               complete: bool = False, portions: int = 1) -> StreamingQuery:
    """Run ``text`` over streams of both topics and write its answer as rows arrive.

    ``out`` None prints each micro-batch and starts over on every run. Otherwise new rows of the
    answer are added to the folder. A text that sums up rows seen earlier, as GROUP BY does, has no
    final rows: with ``complete`` each micro-batch adds the whole answer as it then stands, and
    ``latest_answer`` reads the last one.

    A text that looks at each risk event by itself, as joins and filters do, can be answered for several
    ``portions`` of the events, each joined by tasks of its own. This spreads a busy customer's pairs, while
    every portion reads and keeps the changes anew. A checkpoint goes with one number of portions.
    """
    spark, answers = changes.sparkSession, []
    for i in range(portions) if portions > 1 else ():
        register_views(changes, events.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(portions)) == i))
        answers.append(spark.sql(text))
    register_views(changes, events)
    answer = reduce(DataFrame.unionAll, answers) if answers else spark.sql(text)
    if out is None:
        return print_stream(answer, trigger, "sql")
    if checkpoint is None:
        raise ValueError("an answer in a folder needs a checkpoint")
    writer = answer.writeStream.option("checkpointLocation", checkpoint).queryName("sql")
    if trigger:
        writer = writer.trigger(**trigger)
    if not complete:
        return writer.outputMode("append").format("parquet").start(out)

    def add(whole: DataFrame, epoch: int) -> None:
        session, target = whole.sparkSession, f"{out.rstrip('/')}/{ANSWER}={epoch}"
        if not exists(session, target):
            draft = f"{checkpoint.rstrip('/')}/drafts/{uuid.uuid4().hex}"
            whole.write.parquet(draft)
            move(session, draft, target)

    return writer.outputMode("complete").foreachBatch(add).start()


def latest_answer(spark: SparkSession, out: str) -> DataFrame:
    """The whole answer after the last micro-batch of a ``complete`` query."""
    last = max(int(name.split("=")[1]) for name in names_in(spark, out) if name.startswith(f"{ANSWER}="))
    return spark.read.parquet(f"{out.rstrip('/')}/{ANSWER}={last}")
