"""Removal of passages that an earlier document has, byte by byte, with suffix arrays.

All windows of 50 bytes are dealt into shards by their anchor, the smallest hash of 16 bytes within
them, so equal windows meet. Neighbouring windows with the same anchor travel as one segment of
text. Anchors of a single document are left out beforehand, with a bit table of bounded size. Around
a passage that very many documents have, each has text of its own; there windows are dealt by what
they hold besides the anchor too. Each shard sorts the suffixes of its segments, marks neighbours
with 50 bytes in common, and finds the smallest doc_id of each run of equal windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_duplicates import joined, table_of
from .suffixes import suffix_array
from .text import bucket_of, buckets_for, rows_with_text, slices, spread, text_bytes

LENGTH = 50
GRAM = 16
MOST_BITS = 1 << 29
SLICE = 8 << 20
SHARD_BYTES = 2 << 20
#: An anchor that so many segments of a slice have is busy.
BUSY = 256
#: Windows of a busy anchor that travel together.
STEP = 4
MIX = np.uint64(0x9E3779B97F4A7C15)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    value = data.astype(np.uint64)
    for n in (1, 2, 4):
        value = value[:-n] | (value[n:] << np.uint64(8 * n))
    return value


def grams(eight: np.ndarray) -> np.ndarray:
    """Hashes of the 16 bytes from each position on."""
    return spread(eight[:-8] * MIX + spread(eight[8:]))


def anchored(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: anchor, text, first and last window
    start, as positions in the joined texts. Texts are taken about a megabyte at a time."""
    ends = np.cumsum(list(map(len, texts)))
    found, start = [], 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + (1 << 20), "right")))
        anchor, text, first, last = _anchored(texts[start:stop])
        found.append((anchor, text + start, first + before, last + before))
        start = stop
    return tuple(map(np.concatenate, zip(*found)))


def _anchored(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    least = grams(eights(data))
    width = 1
    while 2 * width <= LENGTH - GRAM + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LENGTH - GRAM + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    doc = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    inside = doc[:len(least)] == doc[LENGTH - 1:]
    fresh = np.append(True, (np.diff(least) != 0) | (np.diff(doc[:len(least)]) != 0)
                      | (np.diff(inside) != 0))
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(least)) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    # The smallest of many hashes is small; mixed again, anchors spread over all buckets.
    return spread(least[first]), doc[first], first, last


def repeated_anchors(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits set for all anchors that several documents have, and for a few others; and the busy anchors.

    The table has one bit for 8 bytes of text, but 64 MB at most; a fuller table lets more text
    through to the shards and changes no result.
    """
    bits = min(MOST_BITS, max(1 << 16, 1 << (size // 8).bit_length()))
    # Each bucket fills its own bytes of the table.
    buckets = 1 << (buckets_for(size // 2) - 1).bit_length()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            anchor, doc, _, _ = anchored(part["text"].to_pylist())
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            start = np.flatnonzero(np.append(True, np.diff(anchor) != 0))[:len(anchor)]
            several = (np.maximum.reduceat(doc, start) != np.minimum.reduceat(doc, start)
                       if len(start) else np.zeros(0, bool))
            busy = anchor[start][np.diff(np.append(start, len(anchor))) >= BUSY]
            # One that several documents of this slice have is sent twice.
            anchor = np.repeat(anchor[start], 1 + several)
            edges, busy_edges = (np.searchsorted(bucket_of(x, buckets), np.arange(buckets + 1))
                                 for x in (anchor, busy))
            rows = [(b, anchor[edges[b]:edges[b + 1]].tobytes(),
                     busy[busy_edges[b]:busy_edges[b + 1]].tobytes())
                    for b in np.flatnonzero(np.diff(edges)).tolist()]
            yield from table_of(rows, "bucket long, anchors binary, busy binary").to_batches()

    def mark(table: pa.Table) -> pa.Table:
        anchor, count = np.unique(joined(table, "anchors", np.uint64), return_counts=True)
        bucket = table["bucket"][0].as_py()
        own = np.zeros(bits // buckets, bool)
        own[bucket_of(anchor[count > 1], bits) - bucket * len(own)] = True
        return table_of([(bucket, np.packbits(own).tobytes(),
                          np.unique(joined(table, "busy", np.uint64)).tobytes())],
                        "bucket long, bits binary, busy binary")

    table = np.zeros((buckets, bits // buckets // 8), np.uint8)
    marked = docs.select("text").mapInArrow(deal, "bucket long, anchors binary, busy binary").groupBy(
        "bucket").applyInArrow(mark, "bucket long, bits binary, busy binary")
    busy = []
    # All parts at once: a local iterator would have them made one after the other.
    for row in marked.collect():
        table[row.bucket] = np.frombuffer(row.bits, np.uint8)
        busy.append(row.busy)
    return table.ravel(), np.sort(np.frombuffer(b"".join(busy), np.uint64))


def split_windows(pieces: list[bytes], anchor: np.ndarray,
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of busy anchors cut into runs of up to STEP windows: segment, first and last window
    start in it, and a hash of the bytes that all such windows share, so that equal windows have equal
    hashes. Which windows form a run depends on where the anchor lies in them."""
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    segment, end = np.repeat(np.arange(len(pieces)), length), np.cumsum(length)
    eight = eights(np.frombuffer(b"".join(pieces), np.uint8))
    place = np.arange(len(segment))
    found = spread(grams(eight)) == anchor[segment[:len(eight) - 8]]
    following = np.minimum.accumulate(np.where(found, place[:len(found)], len(segment))[::-1])[::-1]
    at = np.flatnonzero(place + LENGTH <= end[segment])
    core = following[at] - (following[at] - at) // STEP * STEP
    edge = np.flatnonzero(np.append(True, (np.diff(core) != 0) | (np.diff(at) != 1)))[:len(at)]
    core, first, last = core[edge], at[edge], at[np.append(edge[1:], len(at))[:len(edge)] - 1]
    common = LENGTH - STEP + 1
    key = np.zeros(len(core), np.uint64)
    for offset in (*range(0, common - 8, 8), common - 8):
        key = spread(key * MIX + eight[core + offset])
    segment = segment[first]
    begin = (end - length)[segment]
    return segment, first - begin, last - begin, key


SEGMENTS = ("bucket long, texts binary, lengths binary, docs binary, starts binary, rows binary, "
            "row long, spans binary")


def earlier_pieces(pieces: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Whether each piece stands with a smaller id too; pieces come by ascending id."""
    owner: dict[bytes, int] = {}
    return np.fromiter((owner.setdefault(p, k) for p, k in zip(pieces, ids.tolist())),
                       np.int64, len(pieces)) < ids


def segments(part: pa.RecordBatch, bits: np.ndarray, busy: np.ndarray, buckets: int,
             ) -> Iterator[pa.RecordBatch]:
    """Segments of a slice with anchors of several documents, by shard, and the spans of those that
    a document with a smaller doc_id has in the same slice."""
    order = np.argsort(part["key"].to_numpy(), kind="stable")
    texts = part["text"].to_pylist()
    texts = [texts[i] for i in order]
    key, row = part["key"].to_numpy()[order], part["row"].to_numpy()[order]
    anchor, doc, first, last = anchored(texts)
    place = bucket_of(anchor, len(bits) * 8)
    keep = (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
    anchor, doc, first, last = anchor[keep], doc[keep], first[keep], last[keep]
    data = b"".join(texts)

    def cut(first: np.ndarray, last: np.ndarray) -> list[bytes]:
        return [data[a:b] for a, b in zip(first.tolist(), (last + LENGTH).tolist())]

    pieces = cut(first, last)
    told = earlier_pieces(pieces, key[doc])
    near = np.minimum(np.searchsorted(busy, anchor), len(busy) - 1)
    split = np.flatnonzero((busy[near] == anchor) & ~told) if len(busy) else near[:0]
    if len(split):
        segment, a, b, common = split_windows([pieces[i] for i in split.tolist()], anchor[split])
        whole = np.ones(len(doc), bool)
        whole[split] = False
        a, b, own = a + first[split][segment], b + first[split][segment], doc[split][segment]
        again = earlier_pieces(cut(a, b), key[own])
        anchor, doc, first, last, told = (np.append(x[whole], y) for x, y in (
            (anchor, common), (doc, own), (first, a), (last, b), (told, again)))
        order = np.argsort(doc, kind="stable")
        anchor, doc, first, last, told = (x[order] for x in (anchor, doc, first, last, told))
        pieces = cut(first, last)
    start = np.append(0, np.cumsum(list(map(len, texts))))[doc]
    ids = key[doc]
    spans = np.stack([first - start, last + LENGTH - start], axis=1)
    rows: list[tuple] = []
    # These spans are final; they travel with the segments and pass through the shards.
    at = np.flatnonzero(told)
    edges = np.flatnonzero(np.append(True, np.diff(doc[at]) != 0))[:len(at)]
    for a, b in zip(edges, np.append(edges[1:], len(at))):
        own = int(row[doc[at[a]]])
        rows.append((own % buckets, *[None] * 5, own, spans[at[a:b]].tobytes()))
    at = np.flatnonzero(~told)
    to = bucket_of(anchor[at], buckets)
    at = at[np.argsort(to, kind="stable")]
    edges = np.searchsorted(np.sort(to), np.arange(buckets + 1))
    for bucket, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            some = at[a:b]
            rows.append((bucket, zlib.compress(b"".join([pieces[i] for i in some.tolist()]), 1),
                         (last - first + LENGTH)[some].astype(np.uint32).tobytes(),
                         ids[some].tobytes(), (first - start)[some].astype(np.uint32).tobytes(),
                         row[doc[some]].tobytes(), None, None))
    yield from table_of(rows, SEGMENTS).to_batches()


def earlier_windows(text: np.ndarray, valid: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each valid window stands in the text of a smaller owner too.

    ``text`` holds characters from 1 on with a 0 after each segment.
    """
    order = suffix_array(text, 257, LENGTH)
    # Permuted common prefixes: for each start in the text, whether the suffix sorted before it
    # has the same LENGTH characters.
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    same = valid & (before >= 0)
    same[same] = valid[before[same]]
    at = np.flatnonzero(same)
    eight = eights((np.append(text, np.zeros(LENGTH + 8, text.dtype)) - 1).astype(np.uint8))
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        at = at[eight[at + offset] == eight[before[at] + offset]]
    same[:] = False
    same[at] = True
    order = order[valid[order]]
    if not len(order):
        return valid
    run = np.flatnonzero(~same[order])
    least = np.minimum.reduceat(owner[order], run)
    found = np.zeros(len(text), bool)
    found[order] = np.repeat(least, np.diff(np.append(run, len(order)))) < owner[order]
    return found


class Segments(NamedTuple):
    """Segments of text, one after the other in ``data``, with the doc_id, row and place that each is from."""

    data: bytes
    length: np.ndarray
    doc: np.ndarray
    row: np.ndarray
    start: np.ndarray

    def parts(self, segment: np.ndarray, first: np.ndarray, length: np.ndarray) -> Segments:
        """Parts of segments as segments of their own; ``first`` is a part's place in ``data``."""
        begin = np.cumsum(self.length) - self.length
        data = b"".join([self.data[a:b] for a, b in zip(first.tolist(), (first + length).tolist())])
        return Segments(data, length, self.doc[segment], self.row[segment],
                        self.start[segment] + first - begin[segment])


def without_copies(of: Segments) -> tuple[Segments, np.ndarray, np.ndarray]:
    """Of equal segments only those of the smallest doc_id; rows and spans of the others."""
    end = np.cumsum(of.length)
    pieces = [of.data[a:b] for a, b in zip((end - of.length).tolist(), end.tolist())]
    least: dict[bytes, int] = {}
    for piece, owner in zip(pieces, of.doc.tolist()):
        least[piece] = min(owner, least.get(piece, owner))
    copied = np.fromiter(map(least.__getitem__, pieces), np.int64, len(pieces)) < of.doc
    spans = np.stack([of.start, of.start + of.length], axis=1)[copied]
    left = Segments(b"".join(compress(pieces, ~copied)), *(x[~copied] for x in of[1:]))
    return left, of.row[copied], spans


def shared_parts(of: Segments) -> Segments:
    """The parts of segments with windows that several documents may have.

    Windows are told apart by a place in a table, taken from their hash, so every shared window stays
    and few others do. Where many documents have a passage, their own text around it goes here.
    """
    eight = eights(np.frombuffer(of.data + bytes(7), np.uint8))
    window = grams(eight)
    for step in (16, LENGTH - 32):
        window = window[:-step] * MIX + spread(window[step:])
    segment = np.repeat(np.arange(len(of.length)), of.length)
    end = np.cumsum(of.length)
    at = np.flatnonzero(np.arange(len(segment)) + LENGTH <= end[segment])
    bits = max(16, (4 * len(at)).bit_length())
    place = (spread(window[at]) >> np.uint64(64 - bits)).astype(np.int64)
    owner = of.doc[segment[at]]
    one = np.zeros(1 << bits, np.int64)
    one[place] = owner
    several = np.zeros(1 << bits, bool)
    several[place[one[place] != owner]] = True
    at = at[several[place]]
    # Overlapping windows form one part; those of different segments never overlap.
    edge = np.flatnonzero(np.append(True, np.diff(at) >= LENGTH))[:len(at)]
    first, last = at[edge], at[np.append(edge[1:], len(at))[:len(edge)] - 1]
    return of.parts(segment[first], first, last - first + LENGTH)


def shard_spans(table: pa.Table) -> pa.Table:
    """Spans of a shard's segments that a document with a smaller doc_id has, by row."""
    final = table.filter(pc.is_valid(table["spans"])).select(["row", "spans"])
    table = table.filter(pc.is_null(table["spans"]))
    if not len(table):
        return final
    found = Segments(b"".join(map(zlib.decompress, table["texts"].to_pylist())),
                     joined(table, "lengths", np.uint32).astype(np.int64),
                     joined(table, "docs", np.int64), joined(table, "rows", np.int64),
                     joined(table, "starts", np.uint32).astype(np.int64))
    found, copies, whole = without_copies(found)
    found, more_copies, parts = without_copies(shared_parts(found))
    length = found.length
    segment = np.repeat(np.arange(len(length)), length + 1)
    begin = np.cumsum(length + 1) - length - 1
    within = np.arange(len(segment)) - begin[segment]
    text = np.zeros(len(segment), np.uint16)
    text[within < length[segment]] = np.frombuffer(found.data, np.uint8).astype(np.uint16) + 1
    valid = within + LENGTH <= length[segment]
    at = np.flatnonzero(earlier_windows(text, valid, found.doc[segment])) if len(text) else within
    edge = np.flatnonzero(np.append(True, np.diff(at) != 1))[:len(at)]
    first, last = at[edge], at[np.append(edge[1:], len(at))[:len(edge)] - 1]
    shift = found.start[segment[first]]
    spans = np.concatenate([whole, parts, np.stack([within[first] + shift,
                                                    within[last] + LENGTH + shift], axis=1)])
    owner = np.concatenate([copies, more_copies, found.row[segment[first]]])
    if not len(owner):
        return final
    order = np.argsort(owner, kind="stable")
    owner, spans = owner[order], spans[order]
    edge = np.flatnonzero(np.append(True, np.diff(owner) != 0))
    told = table_of([(int(owner[a]), spans[a:b].tobytes())
                     for a, b in zip(edge, np.append(edge[1:], len(owner)))],
                    "row long, spans binary")
    return pa.table({c: pa.array(final[c].to_pylist() + told[c].to_pylist(), told[c].type)
                     for c in told.column_names})


def united(spans: np.ndarray) -> np.ndarray:
    """Sorted spans with touching ones joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    end = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] > end[:-1]))
    return np.stack([spans[first, 0], end[np.append(first[1:], len(spans)) - 1]], axis=1)


def remove_repeats(docs: DataFrame, *extra: Column, whole_characters: bool = False) -> DataFrame:
    """Every row's doc_id, ``extra`` columns, n_bytes, n_removed, n_spans and kept, the bytes left.

    A byte goes if a string of 50 bytes around it also starts in a document with a smaller doc_id.
    With ``whole_characters`` the rest of a character that a cut goes through is left out of kept,
    so that it is valid UTF-8. A null text is empty; texts under 50 bytes stay whole; rows with the
    same doc_id remove nothing from each other; a row without doc_id counts as the earliest.
    """
    plain = rows_with_text(docs, *extra)
    rows = plain.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn(
        "row", F.xxhash64("key", "text"))
    size = text_bytes(rows)
    sc = docs.sparkSession.sparkContext
    repeated = sc.broadcast(repeated_anchors(rows, size))
    buckets = buckets_for(size, SHARD_BYTES)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            yield from segments(part, *repeated.value, buckets)

    spans = (rows.select("key", "row", "text").mapInArrow(cut, SEGMENTS).groupBy("bucket")
             .applyInArrow(shard_spans, "row long, spans binary"))
    kept = [f for f in plain.schema.fields if f.name != "text"]
    both = rows.drop("key").unionByName(spans, allowMissingColumns=True)
    parts = buckets_for(size, 16 << 20, 1)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gone = None, []
        for part in slices(batches):
            out, taken = [], []
            for i, (row, text, span) in enumerate(zip(*(part[c].to_pylist()
                                                        for c in ("row", "text", "spans")))):
                if row != current:
                    current, gone = row, []
                if span is not None:
                    gone.append(span)
                    continue
                ends = (united(np.frombuffer(b"".join(gone), np.int64).reshape(-1, 2)).tolist()
                        if gone else [])
                edges = [0, *(x for s in ends for x in s), len(text)]
                left = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
                if whole_characters:
                    left = left.decode(errors="ignore").encode()
                taken.append(i)
                out.append((len(text), sum(b - a for a, b in ends), len(ends), left))
            own = part.take(pa.array(taken, pa.int64()))
            columns = table_of(out, "n_bytes long, n_removed long, n_spans long, kept binary")
            yield pa.RecordBatch.from_arrays(
                [own[f.name] for f in kept] + [pa.array(c.to_pylist(), c.type) for c in columns.columns],
                [f.name for f in kept] + columns.column_names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (both.repartition(parts, "row").sortWithinPartitions("row", F.col("spans").isNull())
            .mapInArrow(remove, f"{schema}, n_bytes long, n_removed long, n_spans long, kept binary"))
