"""Console jobs: every micro-batch printed as a short table, for watching a stream by eye.

Only the printed rows, and one more to tell whether there are others, reach the driver.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamenrich.config import scratch_dir

ROWS, WIDTH = 20, 20


def cell(c: Column | str, width: int = WIDTH) -> Column:
    """A value's text as a printed cell shows it: longer texts end in '...' and have ``width``
    characters. A null stays null."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(F.length(text) > width, F.concat(F.left(text, F.lit(width - 3)), F.lit("..."))).otherwise(text)


def _columns_taken(text: str) -> int:
    return sum(0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
               for c in text)


def table_text(headings: Sequence[str], rows: Sequence[Sequence[str | None]]) -> str:
    """Rows under their headings, in columns. Line breaks in a cell are shown as spaces."""
    lines = [[" ".join(("NULL" if v is None else v).splitlines()) for v in row] for row in [headings, *rows]]
    widths = [max(map(_columns_taken, column)) for column in zip(*lines)]
    rule = "+".join(["", *("-" * (w + 2) for w in widths), ""])
    shown = ["|".join(["", *(f" {v}{' ' * (w - _columns_taken(v))} " for v, w in zip(line, widths)), ""])
             for line in lines]
    return "\n".join([rule, shown[0], rule, *shown[1:], rule] if rows else [rule, shown[0], rule, rule])


def print_batch(batch: DataFrame, epoch: int, rows: int = ROWS, width: int = WIDTH) -> None:
    """Print a micro-batch's number and its first rows, and say if there are more."""
    found = batch.select(*(cell(F.col(f"`{c}`"), width).alias(c) for c in batch.columns)).head(rows + 1)
    more = f"\nonly showing the first {rows} rows" if len(found) > rows else ""
    print(f"Batch: {epoch}\n{table_text(batch.columns, found[:rows])}{more}\n", flush=True)


def print_stream(df: DataFrame, trigger: dict | None = None, name: str = "console",
                 also: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Print every micro-batch of a stream, empty ones included.

    Each run starts over from the earliest record: its progress is kept in a new folder. ``also``
    may store a micro-batch first and return what it has stored, which is then printed.
    """
    def show(batch: DataFrame, epoch: int) -> None:
        print_batch(also(batch, epoch) if also else batch, epoch)

    writer = df.writeStream.foreachBatch(show).queryName(name).option(
        "checkpointLocation", scratch_dir(df.sparkSession, name))
    return (writer.trigger(**trigger) if trigger else writer).start()


def batch_store(out: str) -> Callable[[DataFrame, int], DataFrame]:
    """Keeps every micro-batch of one run in a folder of its own under ``out``."""
    def store(batch: DataFrame, epoch: int) -> DataFrame:
        batch.write.parquet(f"{out}/batch={epoch}")
        return batch.sparkSession.read.schema(batch.schema).parquet(f"{out}/batch={epoch}")

    return store
