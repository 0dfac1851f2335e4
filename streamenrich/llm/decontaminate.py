"""Benchmark decontamination with a distributed positional inverted index.

``build_index`` stores the corpus as index segments: a segment covers some megabytes of documents
and holds, for each distinct word, the sorted positions at which it stands. ``find_phrases``
looks up every phrase in every segment: it starts from the positions of the phrase's rarest word
in that segment and keeps those at which each other word stands at its own distance.
``find_near`` does the same for words that stand near each other in any order. Documents never
span segments, so nothing is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .text import WordHashes, rows_with_text, slices

#: Upper case A-Z to lower case; other ASCII characters than letters and digits to spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))
SEGMENT_BYTES = 12 << 20
SEGMENT = ("segment string, doc_ids array<long>, ends array<long>, terms binary, term_ends binary, "
           "positions binary")
FOUND = "segment string, place int, doc_id long, n_words long, hit_positions array<int>, items array<string>"


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of all texts, one row per segment, written under the checkpoint folder.

    A null or empty text is a document without words. Rows that share a doc_id stay apart.
    """
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches, SEGMENT_BYTES):
            found = [hashes.of(words(t)) for t in part["text"].to_pylist()]
            terms = np.concatenate(found)
            order = np.argsort(terms, kind="stable").astype(np.int32)
            distinct, first = np.unique(terms[order], return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]),
                pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([np.cumsum([len(x) for x in found])], pa.list_(pa.int64())),
                pa.array([distinct.tobytes()]),
                pa.array([np.append(first[1:], len(terms)).astype(np.int32).tobytes()
                          if len(terms) else b""]),
                pa.array([order.tobytes()])],
                ["segment", "doc_ids", "ends", "terms", "term_ends", "positions"])

    return materialize(rows_with_text(docs).mapInArrow(index, SEGMENT), "word-index")


class Segment:
    """One index segment in memory."""

    def __init__(self, terms: bytes, term_ends: bytes, positions: bytes, ends: list[int]):
        self.terms = np.frombuffer(terms, np.uint64)
        self.term_ends = np.frombuffer(term_ends, np.int32).astype(np.int64)
        self.term_starts = np.append(0, self.term_ends)[:-1]
        self.positions = np.frombuffer(positions, np.int32).astype(np.int64)
        self.ends = np.asarray(ends, np.int64)
        counts = self.term_ends - self.term_starts
        #: Sorted pairs (term, position) as single numbers, for binary search.
        self.postings = (np.repeat(np.arange(len(counts)), counts) << 32) | self.positions

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and posting counts; words that the segment lacks count 0."""
        if not len(self.terms):
            return np.zeros(hashes.shape, np.int64), np.zeros(hashes.shape, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return at, np.where(self.terms[at] == hashes,
                            self.term_ends[at] - self.term_starts[at], 0)

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, "right")

    def candidates(self, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted term all its positions, with the number of the wish."""
        wish = np.repeat(np.arange(len(term)), count)
        within = np.arange(len(wish)) - np.repeat(np.cumsum(count) - count, count)
        return wish, self.positions[self.term_starts[term][wish] + within]

    def phrases(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``hashes``, start) of each occurrence; all rows have the same length."""
        term, count = self.lookup(hashes)
        rows = np.flatnonzero(count.all(axis=1))
        rarest = count[rows].argmin(axis=1)
        wish, position = self.candidates(term[rows, rarest], count[rows, rarest])
        start = position - rarest[wish]
        row = rows[wish]
        keep = start >= 0
        row, start = row[keep], start[keep]
        for offset in range(hashes.shape[1]):
            sought = (term[row, offset] << 32) | (start + offset)
            at = np.minimum(np.searchsorted(self.postings, sought), len(self.postings) - 1)
            keep = self.postings[at] == sought if len(sought) else np.zeros(0, bool)
            row, start = row[keep], start[keep]
        keep = self.document(start) == self.document(start + hashes.shape[1] - 1)
        return row[keep], start[keep]

    def near(self, hashes: np.ndarray, distance: int) -> np.ndarray:
        """Positions of the rarest of some words with every other word of them in the same
        document at most ``distance`` words away."""
        term, count = self.lookup(hashes)
        if not count.all():
            return np.zeros(0, np.int64)
        rarest = int(count.argmin())
        position = self.positions[self.term_starts[term[rarest]]:self.term_ends[term[rarest]]]
        document = self.document(position)
        low = np.maximum(position - distance, np.append(0, self.ends)[document])
        high = np.minimum(position + distance, self.ends[document] - 1)
        keep = np.ones(len(position), bool)
        for t in term:
            keep &= (np.searchsorted(self.postings, (t << 32) | high, "right")
                     > np.searchsorted(self.postings, (t << 32) | low))
        return position[keep]


def _search(index: DataFrame, find: Callable[[Segment], Iterator[tuple[str, np.ndarray]]],
            ) -> DataFrame:
    """Run ``find``, which yields items with the word positions they cover, on every segment."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, ends, *rest = (batch[c][row].as_py() for c in (
                    "doc_ids", "ends", "terms", "term_ends", "positions"))
                segment = Segment(*rest, ends)
                hit = np.zeros(ends[-1], bool)
                items: dict[int, set[str]] = {}
                for item, covered in find(segment):
                    hit[covered] = True
                    for d in np.unique(segment.document(covered)).tolist():
                        items.setdefault(d, set()).add(item)
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch["segment"][row].as_py()] * len(ids)),
                    pa.array(range(len(ids)), pa.int32()),
                    pa.array(ids, pa.int64()), pa.array(np.diff([0, *ends]), pa.int64()),
                    pa.array([np.flatnonzero(hit[a:b]) if d in items else []
                              for d, (a, b) in enumerate(zip(starts, ends))],
                             pa.list_(pa.int32())),
                    pa.array([sorted(items.get(d, ())) for d in range(len(ids))],
                             pa.list_(pa.string()))],
                    ["segment", "place", "doc_id", "n_words", "hit_positions", "items"])

    return index.mapInArrow(search, FOUND)


def phrase_blocks(items: DataFrame, window: int, block_bytes: int = 32 << 20,
                  ) -> list[dict[int, tuple[list[str], np.ndarray]]]:
    """Windows of ``window`` words of all items, by their length, as (item names, word hashes).

    One block is at most about ``block_bytes`` of item text, so it fits every task; a larger set of
    items gives several blocks. An item with fewer words is one window; an item without words
    or without a name has none.
    """
    items = items.where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    out = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found: dict[int, tuple[list[str], list[np.ndarray]]] = {}
        hashes = WordHashes()
        for item, text in rows.toLocalIterator():
            h = hashes.of(words(text.encode()))
            if len(h):
                n = min(window, len(h))
                names, arrays = found.setdefault(n, ([], []))
                windows = np.lib.stride_tricks.sliding_window_view(h, n)
                names += [item] * len(windows)
                arrays.append(windows)
        out.append({n: (names, np.concatenate(arrays)) for n, (names, arrays) in found.items()})
    return out


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10,
                 block_bytes: int = 32 << 20) -> list[DataFrame]:
    """For each block of items (one for all but very large sets) every document of the index with
    n_words, the word positions inside any occurrence of a window of an item, and those items.

    ``items`` has item_id and text. A document without an occurrence has empty lists.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    sc = index.sparkSession.sparkContext

    def finder(block: dict[int, tuple[list[str], np.ndarray]]) -> DataFrame:
        shared = sc.broadcast(block)

        def find(segment: Segment) -> Iterator[tuple[str, np.ndarray]]:
            for n, (names, hashes) in shared.value.items():
                for row, start in zip(*(x.tolist() for x in segment.phrases(hashes))):
                    yield names[row], np.arange(start, start + n)
        return _search(index, find)

    return [finder(block) for block in phrase_blocks(items, window, block_bytes)] or [
        _search(index, lambda segment: iter(()))]


def find_near(index: DataFrame, terms: dict[str, str], distance: int) -> DataFrame:
    """Documents in which all words of a query stand within ``distance`` words of its rarest one.

    ``terms`` maps names to words; hit_positions are those of the rarest word.
    """
    wanted = {name: WordHashes().of(words(text.encode())) for name, text in terms.items()}

    def find(segment: Segment) -> Iterator[tuple[str, np.ndarray]]:
        for name, hashes in wanted.items():
            if len(hashes) and len(found := segment.near(hashes, distance)):
                yield name, found
    return _search(index, find)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10,
                  block_bytes: int = 32 << 20) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document: its words, those inside any window of
    a benchmark item, and the items found.

    Rows that share a doc_id stay apart. Items are searched in blocks of ``block_bytes`` of text; the
    result does not depend on it.
    """
    found = find_phrases(build_index(docs), items, window, block_bytes)
    if len(found) == 1:
        return found[0].select("doc_id", "n_words",
                               F.size("hit_positions").cast("long").alias("n_hit"), "items")
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    merged = F.array_distinct(F.flatten(F.collect_list("hit_positions")))
    return every.groupBy("segment", "place", "doc_id", "n_words").agg(
        F.size(merged).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).select(
        "doc_id", "n_words", "n_hit", "items")
