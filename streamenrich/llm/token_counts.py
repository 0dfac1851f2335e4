"""Token counts of whole texts without moving any text.

A piece model never joins characters across the start of a run of spaces, so a text's count is
the sum over its units (a run of spaces and the word after it). Units are looked up in two tiers
inside the map tasks: a broadcast table with the lengths of the corpus' most frequent units, then
a cache of the worker, which encodes what it has not seen. Only per-task candidates for the
frequent table are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .text import rows_with_text, slices

UNIT = re.compile(" +[^ ]*")
SPACE_MARK = "\u2581"
LONGEST_KEPT = 64


def units(text: str) -> list[str]:
    """Runs of spaces with the word after each; the model reads its space mark as a space and
    puts one space before a text that isn't empty."""
    return UNIT.findall(" " + text.replace(SPACE_MARK, " ")) if text else []


def unit_length(unit: str, encode: Callable[[str], list]) -> int:
    """Tokens of a unit. The model adds a unit's first space itself, but not to an empty text, so a
    single space at the end of a text is counted here."""
    return len(encode(unit[1:])) if len(unit) > 1 else 1


class UnitLengths(dict):
    """Tokens by unit: the frequent table plus up to ``limit`` more units of this worker."""

    def __init__(self, frequent: dict[str, int], model: bytes, limit: int = 500_000):
        super().__init__(frequent)
        self.frequent, self.limit = frequent, limit
        self.encode = SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, unit: str) -> int:
        length = unit_length(unit, self.encode)
        if len(unit) <= LONGEST_KEPT:
            if len(self) >= self.limit + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[unit] = length
        return length


def frequent_units(docs: DataFrame, entries: int = 65_536, per_task: int = 8_192,
                   held: int = 400_000) -> list[str]:
    """The most frequent units over all documents, at most ``entries``.

    Each task counts its own units, dropping the rarest whenever it holds more than ``held``,
    and sends its ``per_task`` most frequent. The selection affects speed only.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                seen.update(units(text.decode()))
            least = 1
            while len(seen) > held:
                seen = Counter({u: n for u, n in seen.items() if n > least})
                least *= 2
        top = [(u, n) for u, n in seen.most_common(per_task) if len(u) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_pydict({"unit": [u for u, _ in top], "n": [n for _, n in top]},
                                         pa.schema([("unit", pa.string()), ("n", pa.int64())]))

    top = (docs.select("text").mapInArrow(count, "unit string, n long")
           .groupBy("unit").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "unit").limit(entries))
    return [row.unit for row in top.collect()]


def count_tokens(docs: DataFrame, model_file: str, frequent: int = 65_536) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, as the sentencepiece model encodes its text.

    No begin, end or other special token is added, and their strings inside a text are ordinary
    text. A null or empty text has 0 tokens. Repeated rows each give a row.
    """
    model = Path(model_file).read_bytes()
    docs = rows_with_text(docs)
    encode = SentencePieceProcessor(model_proto=model).encode
    table = docs.sparkSession.sparkContext.broadcast(
        {unit: unit_length(unit, encode) for unit in frequent_units(docs, frequent)})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = UnitLengths(table.value, model).__getitem__
        for part in slices(batches):
            texts = part["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(map(len, texts), pa.int64()),
                 pa.array([sum(map(length, units(t.decode()))) for t in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
