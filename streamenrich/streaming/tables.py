"""Tables with the latest value of each key, kept as a log of changes.

A micro-batch adds only its own changes: for each of its keys the values with the greatest order. A
reader takes the greatest order over all of them, so that changes that arrive late or twice never
replace newer ones. Now and then all changes are written together, one row for each key, and readers go
on from there. That happens when the changes since the last time have grown to a share of the table,
so each row is rewritten a few times in all, however many micro-batches there are.

A table has one writing job at a time. Parts appear as whole folders, which are never changed:
``changes-<number>-<job>-<epoch>``, and ``whole-<number>`` with all changes up to that number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import input_bytes
from streamenrich.sources.files import make_folder, move, names_in, remove_own

#: Changes are written together when there are as many parts, or when they have this share of the bytes.
MOST_PARTS, LEAST_PARTS, SHARE = 100, 4, 0.5


def _number(part: str) -> int:
    return int(part.split("-")[1])


def _parts(spark: SparkSession, path: str) -> tuple[str | None, list[str]]:
    """The last part with the whole table, and those with the changes since then."""
    names = names_in(spark, path)
    whole = max((n for n in names if n.startswith("whole-")), key=_number, default=None)
    since = _number(whole) if whole else -1
    return whole, sorted((n for n in names if n.startswith("changes-") and _number(n) > since), key=_number)


def _newest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("key").agg(F.max("written").alias("written"),
                                      F.max_by("value", "written").alias("value"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    whole, changes = _parts(spark, path)
    return _newest(spark.read.parquet(*(f"{path}/{n}" for n in [whole, *changes] if n)))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """One row for each key, with its latest values."""
    return _stored(spark, path.rstrip("/")).select("key.*", "value.*")


def latest_writer(spark: SparkSession, path: str, key: Sequence[str], order: str, checkpoint: str
                  ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that adds every micro-batch to the table at ``path``.

    A job that starts over without its checkpoint adds its changes once more, to no effect.
    """
    path, drafts = path.rstrip("/"), f"{checkpoint.rstrip('/')}/table"
    job = next((n for n in names_in(spark, drafts) if n.startswith("job_")), None)
    if job is None:
        job = f"job_{uuid.uuid4().hex}"
        make_folder(spark, f"{drafts}/{job}")
    made: list[str] = []

    def place(rows: DataFrame, name: str) -> None:
        draft = f"{drafts}/{uuid.uuid4().hex}"
        rows.write.parquet(draft)
        move(rows.sparkSession, draft, f"{path}/{name}")
        made.append(name)

    def add(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        names = names_in(session, path)
        if not any(n.endswith(f"-{job}-{epoch}") for n in names):
            values = [c for c in batch.columns if c not in (*key, order)]
            number = max(map(_number, names), default=-1) + 1
            place(_newest(batch.select(
                F.struct(*key).alias("key"), F.col(order).alias("written"),
                F.struct(*values).alias("value"))), f"changes-{number}-{job}-{epoch}")
        whole, changes = _parts(session, path)
        size = input_bytes(session, [f"{path}/{whole}"]) if whole else 0
        if len(changes) >= MOST_PARTS or len(changes) >= LEAST_PARTS and input_bytes(
                session, [f"{path}/{n}" for n in changes]) >= SHARE * size:
            place(_stored(session, path), f"whole-{_number(changes[-1])}")
            # Readers may still use the parts merged just now. Those merged before that can go, if this
            # run has made them.
            for name in [n for n in made if whole and n != whole and _number(n) <= _number(whole)]:
                remove_own(session, f"{path}/{name}")
                made.remove(name)

    return add
