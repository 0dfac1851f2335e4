"""Shared steps of the corpus operators: bounded slices of text, word hashes, row selection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20
BUCKET_BYTES = 24 << 20


def rows_with_text(docs: DataFrame, *extra: Column, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The columns an operator needs, as (doc_id long, text binary, *extra); a null text is
    empty. Other columns of the table are dropped, so their names cannot clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string").cast("binary"),
                                  F.lit(b"")).alias("text"), *extra)


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES,
           column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(
            zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def remainder(modulus: int, id_col: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split into folds. A row
    without an id falls into fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus, F.lit(0))


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of the column ``text`` over all rows."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def buckets_for(size: int, per_bucket: int = BUCKET_BYTES, least: int = 16) -> int:
    """Hash buckets such that one holds about ``per_bucket`` bytes."""
    return max(least, -(-size // per_bucket))


class WordHashes(dict):
    """64-bit hashes of words, remembered for repeated words up to a fixed number of entries.

    Two different words of a corpus get the same hash with a chance of about
    (number of distinct words)^2 / 2^65.
    """

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket numbers of 64-bit hashes, from their upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
