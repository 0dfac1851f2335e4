"""Document fingerprints from prefix polynomial hashes.

For a text c[0..n) the prefix array holds P[i] = sum of c[j] * B^j (j < i) modulo a prime. From it
the hash of any span follows in constant time, so spans of any texts can be compared, and the
longest common extension of two positions is found by binary search.

A fingerprint is a string: the hash of the whole text, its length, and the 32 smallest hashes of
its spans of 16 characters. Equal texts have equal fingerprints, and the share of common span
hashes tells how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import buckets_for, rows_with_text, slices, text_bytes

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_103_515_245, 987_654_321)
SPAN = 16
KEPT = 32
PART_BYTES = 16 << 20


class Powers:
    """B^i and B^-i modulo each prime, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones((2, 1), np.uint64)

    def reach(self, length: int) -> None:
        while self.up.shape[1] <= length:
            n = self.up.shape[1]
            grown = []
            for table, exponent in ((self.up, 1), (self.down, -1)):
                step = np.array([[pow(b, exponent * n, p)] for b, p in zip(BASES, PRIMES)],
                                np.uint64)
                grown.append(np.hstack([table, table * step % MODULI]))
            self.up, self.down = grown


MODULI = np.array([[p] for p in PRIMES], np.uint64)
POWERS = Powers()


class PrefixHashes:
    """Prefix arrays of one text, modulo both primes."""

    def __init__(self, prefix: np.ndarray):
        self.prefix = prefix
        self.length = prefix.shape[1] - 1

    @classmethod
    def of(cls, text: str) -> PrefixHashes:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        POWERS.reach(len(codes))
        prefix = np.zeros((2, len(codes) + 1), np.uint64)
        np.cumsum(codes * POWERS.up[:, :len(codes)] % MODULI, axis=1, out=prefix[:, 1:])
        return cls(prefix % MODULI)

    def joined(self, length: int, other: PrefixHashes, taken: int) -> PrefixHashes:
        """Of this text's first ``length`` characters with the other's first ``taken`` after them,
        without looking at any character."""
        taken = min(taken, other.length)
        POWERS.reach(length + taken)
        added = other.prefix[:, 1:taken + 1] * POWERS.up[:, length:length + 1] % MODULI
        return PrefixHashes(np.hstack([
            self.prefix[:, :length + 1], (self.prefix[:, length:length + 1] + added) % MODULI]))

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Hash of the characters from start to stop, the same wherever they stand."""
        POWERS.reach(start)
        value = (self.prefix[:, stop] + MODULI[:, 0] - self.prefix[:, start]) % MODULI[:, 0]
        first, second = (value * POWERS.down[:, start] % MODULI[:, 0]).tolist()
        return first, second

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common text from two positions on, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def smallest_spans(self) -> np.ndarray:
        """The smallest distinct hashes of all spans of SPAN characters (a shorter text is one)."""
        if not self.length:
            return np.zeros(0, np.uint64)
        width = min(SPAN, self.length)
        row, p = self.prefix[0], np.uint64(PRIMES[0])
        hashes = (row[width:] + p - row[:-width]) % p * POWERS.down[0, :len(row) - width] % p
        some = np.partition(hashes, 4 * KEPT)[:4 * KEPT] if len(hashes) > 4 * KEPT else hashes
        least = np.unique(some)[:KEPT]
        return least if len(least) == KEPT or some is hashes else np.unique(hashes)[:KEPT]


def written(text: PrefixHashes, spans: np.ndarray) -> str:
    first, second = text.prefix[:, -1].tolist()
    return f"{first:08x}{second:08x}-{text.length:x}-{spans.astype('>u4').tobytes().hex()}"


def likeness(first: str, second: str) -> float:
    """Estimated share of common spans of two texts, from their fingerprints: 1 for equal ones."""
    if first == second:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x.rpartition("-")[2]), ">u4") for x in (first, second))
    return span_likeness(a, b)


def span_likeness(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a) or not len(b):
        return 0.0
    union = np.union1d(a, b)[:KEPT]
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), union).sum() / len(union))


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt into ranges of doc_id and sorted, each range followed by a copy of the row
    after it, so that every row's successor is in its own task.

    The bounds are ids of the table, so the row that opens the next range is known by its id. The
    last range is followed by the first row of all. Null ids come first.
    """
    parts = buckets_for(text_bytes(docs), PART_BYTES, 1)
    shares = [i / parts for i in range(parts)]
    lowest = -(1 << 63)
    keyed = docs.withColumn("key", F.coalesce("doc_id", F.lit(lowest)))
    found = keyed.agg(F.percentile_approx("key", shares, max(10_000, 10 * parts)).alias("b"),
                      F.min("key").alias("least")).first()
    bounds = np.unique(np.array([found.least, *found.b] if found.b else [lowest], np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(bounds)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = shared.value
        for batch in batches:
            keys = batch["key"].to_numpy()
            part = np.searchsorted(b, keys, "right") - 1
            opens = np.flatnonzero(b[part] == keys)
            for rows, to, after in ((batch, part, False),
                                    (batch.take(pa.array(opens)), (part[opens] - 1) % len(b), True)):
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(to, pa.int64()),
                     pa.array(np.full(len(to), after))], [*rows.schema.names, "part", "after"])

    schema = "doc_id long, text binary, key long, part long, after boolean"
    return (keyed.mapInArrow(deal, schema).repartition(parts, "part")
            .sortWithinPartitions("part", "after", "key", "text"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of its edited form, in which the last half is replaced by the
    start of the next document (by doc_id; after the last comes the first).

    near_edited and near_next tell how alike the text is to its edited form and to the next
    document, common_start how many characters it begins with in common with the next. A null
    text is empty; an empty text is like another empty one only. Rows with the same doc_id follow
    each other in the order of their texts.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for piece in slices(batches):
            rows = []
            for doc_id, raw, after in zip(*(piece[c].to_pylist()
                                            for c in ("doc_id", "text", "after"))):
                if after and last is None:
                    continue
                text = raw.decode()
                hashes = PrefixHashes.of(text)
                spans = hashes.smallest_spans()
                mark = written(hashes, spans)
                if last is not None:
                    rows.append(edited_row(*last, text, hashes, spans, mark))
                last = None if after else (doc_id, text, hashes, spans, mark)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, OUT)

    return in_order_with_next(rows_with_text(docs)).mapInArrow(
        compare, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double, "
                 "common_start long")


OUT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()),
                 ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                 ("near_edited", pa.float64()), ("near_next", pa.float64()),
                 ("common_start", pa.int64())])


def edited_row(doc_id: int | None, text: str, hashes: PrefixHashes, spans: np.ndarray, mark: str,
               next_text: str, next_hashes: PrefixHashes, next_spans: np.ndarray,
               next_mark: str) -> dict:
    half = len(text) // 2
    edited = hashes.joined(len(text) - half, next_hashes, half)
    edited_spans = edited.smallest_spans()
    edited_mark = written(edited, edited_spans)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_text": text[:len(text) - half] + next_text[:half],
            "fingerprint": mark, "edited_fingerprint": edited_mark,
            "near_edited": 1.0 if mark == edited_mark else span_likeness(spans, edited_spans),
            "near_next": 1.0 if mark == next_mark else span_likeness(spans, next_spans),
            "common_start": hashes.common_extension(0, next_hashes, 0)}
