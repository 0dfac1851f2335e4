"""Packing of tokenized documents into training sequences of a fixed length.

Tokenizing and cutting happen in map tasks; only (document, piece, length) rows are packed.
Pieces of full length are sequences of their own. The others are dealt into shards of some ten
thousand pieces. Within a shard each piece goes where the sum over gap sizes of (open sequences
with that gap)^2 becomes smallest. Sequences left with a gap worth filling are taken apart and
packed once more, in fewer shards.
"""

from __future__ import annotations

import json
import os
import re
import string
import sys
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..config import materialize
from .text import rows_with_text, slices

#: Characters with the Unicode property White_Space, as the tokenizer's split pattern has them.
WHITE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
         "\u2028\u2029\u202f\u205f\u3000")
#: A mark that follows an ASCII letter begins a run of its own, so that words repeat more often.
MARKS = b'.,;:!?)"'
#: Latin or Cyrillic letters, with or without a space before them, are one word to the tokenizer.
WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u048a-\u052f]+")
WORDWISE = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
LONGEST_KEPT = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def white_bytes(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to white space."""
    ascii_white = np.zeros(256, bool)
    ascii_white[[ord(c) for c in WHITE if c < "\x80"]] = True
    white = ascii_white[data]
    lead = np.flatnonzero(data >= 0xC2)
    padded = np.append(data, np.zeros(2, np.uint8))
    for size in (2, 3):
        wanted = [int.from_bytes(c.encode()) for c in WHITE if len(c.encode()) == size]
        number = np.zeros(len(lead), np.int64)
        for k in range(size):
            number = number << 8 | padded[lead + k]
        found = lead[np.isin(number, wanted)]
        for k in range(size):
            white[found + k] = True
    return white


def units_of(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of white space with the characters after them of all texts, one after the other, and
    where each text's begin among them, with the end of the last. Marks after a word are cut off."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.append(0, np.cumsum(list(map(len, texts)), dtype=np.int64))
    white = white_bytes(data)
    fresh = white.copy()
    fresh[1:] &= ~white[:-1]
    letter, mark = np.zeros((2, 256), bool)
    letter[np.frombuffer(string.ascii_letters.encode(), np.uint8)] = True
    mark[np.frombuffer(MARKS, np.uint8)] = True
    fresh[1:] |= letter[data[:-1]] & mark[data[1:]]
    fresh[begin[begin < len(data)]] = True
    start = np.flatnonzero(fresh)
    offsets = np.append(start, len(data)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return runs.dictionary_encode(), np.searchsorted(start, begin)


class UnitIds(dict):
    """Token ids, as little-endian unsigned 32-bit numbers, of a run of white space with the
    characters after it, in UTF-8. A byte-level BPE never joins tokens across such a start.

    At most ``limit`` runs are kept. When half of them are new, those not used since go.
    """

    def __init__(self, tokenizer: str, limit: int = 600_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        self.before: dict[bytes, bytes] = {}
        parts = json.loads(tokenizer)
        self.letters = byte_letters()
        # Whether single words need no more than the merges of the model.
        self.wordwise = (WORDWISE.items() <= (parts["pre_tokenizer"] or {}).items() and not parts["normalizer"]
                         and not any(WORD.fullmatch(t["content"]) for t in parts["added_tokens"]))

    def encode(self, units: list[bytes]) -> list[bytes]:
        texts = [u.decode() for u in units]
        merge, letters = self.tokenizer.model.tokenize, self.letters
        numbers = [array("I", [t.id for t in merge(unit.decode("latin-1").translate(letters))])
                   if self.wordwise and WORD.fullmatch(text) else None for unit, text in zip(units, texts)]
        others = [i for i, ids in enumerate(numbers) if ids is None]
        for i, found in zip(others, self.tokenizer.encode_batch_fast([texts[i] for i in others],
                                                                     add_special_tokens=False)):
            numbers[i] = array("I", found.ids)
        if sys.byteorder == "big":
            for ids in numbers:
                ids.byteswap()
        return [ids.tobytes() for ids in numbers]

    def look_up(self, units: list[bytes]) -> list[bytes]:
        """Ids of different runs. New ones are encoded together, which takes less time for each."""
        if len(self) >= self.limit // 2:
            self.before = dict(self)
            self.clear()
        ids = list(map(self.get, units))
        absent = [i for i, found in enumerate(ids) if found is None]
        for i in absent:
            ids[i] = self.before.get(units[i])
        new = [i for i in absent if ids[i] is None]
        for i, found in zip(new, self.encode([units[i] for i in new])):
            ids[i] = found
        self.update((units[i], ids[i]) for i in absent if len(units[i]) <= LONGEST_KEPT)
        return ids

    def of(self, texts: list[str | bytes]) -> list[bytes]:
        """Token ids of whole texts. Each different run in them is looked up once."""
        units, begin = units_of([t.encode() if isinstance(t, str) else t for t in texts])
        ids = pa.array(self.look_up(units.dictionary.to_pylist()), pa.large_binary()).take(units.indices)
        if not len(ids):
            return [b""] * len(texts)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[begin].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def unit_ids(tokenizer: str) -> UnitIds:
    """The ids that a Python worker keeps from one task to the next."""
    # Spark runs a task on each core; more threads in a task would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return UnitIds(tokenizer)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                     ) -> DataFrame:
    """Token pieces of every document: its ids and then ``end_id``, cut only if longer than
    ``capacity``. All pieces but the first have the full length. A null text is empty."""
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = unit_ids(tokenizer)
        for part in slices(batches, 8 << 20):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), units.of(part["text"].to_pylist())):
                ids += end
                total = len(ids) // 4
                stops = range(total % capacity or capacity, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(memoryview(ids)[4 * start:4 * stop])))
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows_with_text(docs).mapInArrow(cut, PIECES)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; longer pieces are placed first.

    A new sequence is opened only if a piece fits none that is open.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    open_at: dict[int, list[int]] = defaultdict(list)
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        # Moving a sequence from gap g to g - size changes the sum by 2 (n[g - size] - n[g] + 1);
        # one that becomes full is no longer open.
        change = count[:capacity + 1 - size] - count[size:] + 1
        change[0] = -count[size]
        change = np.where(count[size:] > 0, change, np.iinfo(np.int64).max)
        best = int(change.argmin())
        gap = best + size
        if count[gap]:
            bin_ = open_at[gap].pop()
            count[gap] -= 1
        else:
            bin_, gap = opened, capacity
            opened += 1
        sequence[item], offset[item] = bin_, capacity - gap
        if gap > size:
            open_at[gap - size].append(bin_)
            count[gap - size] += 1
    return sequence, offset


def _pack_shards(pieces: DataFrame, capacity: int, shards: int, stage: int) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"),
                               ("start", "ascending")])
        lengths = table["length"].to_numpy()
        sequence, offset = pack_lengths(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        shard = table["shard"][0].as_py()
        ids = (np.int64(stage) << 60) | (np.int64(shard) << 32) | sequence
        return table.drop(["shard"]).append_column("sequence_id", pa.array(ids)).append_column(
            "offset", pa.array(offset)).append_column("filled", pa.array(filled[sequence]))

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", F.lit(stage)),
                                              F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(
        pack, PIECES + ", sequence_id long, offset long, filled long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   per_shard: int = 20_000, worth: int = 8) -> DataFrame:
    """Every piece of every document with its sequence_id and offset there.

    Sequences hold at most ``capacity`` tokens and have no gap before their last token. Sequences
    that end the first packing with over ``worth`` free tokens are packed again. A null or empty
    text is a piece of one token; repeated rows are packed each.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.monotonically_increasing_id() + F.lit(3 << 60)).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    first = materialize(_pack_shards(short, capacity, -(-short.count() // per_shard) or 1, 1),
                        "packed")
    loose = first.where(F.col("filled") < capacity - worth)
    again = _pack_shards(loose.select(*pieces.columns), capacity,
                         -(-loose.count() // per_shard) or 1, 2)
    return (full.unionByName(first.where(F.col("filled") >= capacity - worth).drop("filled"))
            .unionByName(again.drop("filled")))
