"""Language-model scores from a probabilistic suffix tree over words.

A text is its lower-cased words and a final end. The next token depends on the longest suffix of
the tokens before it that the tree has as a state. A context of up to three tokens becomes a state
if its next tokens differ enough from those of the context one token shorter. A state tells the
chances of the tokens that follow it a few times; what is left goes to all others in proportion to
the shorter context's chances, down to discounted counts of single tokens. Tokens that training
never saw count as one further token.

The tree grows with the corpus, so it is a table. A text's log chance is a sum over all its runs of
up to four tokens: a run adds by what factor its own chance differs from the one that the shorter
context gives its last token, and, where it is a state itself, the factor for tokens it doesn't
tell. So each run is looked up by itself, in hash buckets, and only sums by document leave them.
Runs that make up a fixed share of all are few; every task has those at hand, and no bucket is
filled by a single one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .text import bucket_of, buckets_for, rows_with_text, slices, spread, text_bytes

DEPTH = 3
DISCOUNT = 0.6
#: Bytes of text whose runs are counted together, and whose words are hashed together.
SLICE, BLOCK = 6 << 20, 1 << 19
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
END = np.uint64(0xE7037ED1A0B428DB)
#: Bytes of a run's key by which the sieve tells runs of one bucket apart.
KEY_BYTES = 3
#: Bits of a sieve for one bucket, and for all.
SECTION_BITS, SIEVE_BITS = 1 << 22, 1 << 30
#: Runs above this share of all tokens are looked up without a shuffle.
COMMON = 5e-6


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^0, BASE^1, ... modulo 2^64, and their inverses."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
                 for base in (BASE, pow(BASE, -1, 1 << 64)))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in a row, as 64-bit hashes, and the number of tokens of each text.

    Tokens are the words between white space, with A-Z in lower case, and an end. A word's hash is a
    polynomial of its bytes, taken from sums over all texts, so that no word is looked at by itself.
    """
    codes = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    power, inverse = powers(max(BLOCK * 2, 1 << len(codes).bit_length()))
    white = WHITE[codes]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    sums = (codes + np.uint64(1)) * power[:len(codes)]
    np.cumsum(sums, out=sums)
    word = spread((sums[end - 1] - sums[start - 1]) * inverse[start])
    # The texts lie between single spaces.
    last = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    return np.insert(word, last, END), np.diff(last, prepend=0) + 1


def chain(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Key of a context followed by a token; the empty context is 0."""
    return spread(context * np.uint64(BASE) + token)


def suffix_keys(token: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, keys) of the contexts of 0, 1, ... DEPTH tokens before each token, for the tokens
    of several texts in a row. Contexts do not reach into the text before."""
    within = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    yield np.arange(len(token)), np.zeros(len(token), np.uint64)
    for size in range(1, DEPTH + 1):
        at = np.flatnonzero(within >= size)
        key = np.zeros(len(at), np.uint64)
        for back in range(size, 0, -1):
            key = chain(key, token[at - back])
        yield at, key


def read_tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in a row, and the number of tokens of each text."""
    found = [hash_words(block["text"].to_pylist()) for block in slices([part], BLOCK)]
    return tuple(np.concatenate(x) for x in zip(*found))


def together(rows: DataFrame, size: int) -> DataFrame:
    """Small input partitions read together, so that counts of a slice merge more rows."""
    return rows.coalesce(max(1, -(-size // SLICE)))


@dataclass
class Sieve:
    """A bit for every frequent run. It may let others pass, more of them in a very large corpus."""

    buckets: int
    width: int
    bits: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        low = keys & np.uint64((1 << 8 * KEY_BYTES) - 1)
        place = bucket_of(keys, self.buckets) * self.width + section_place(low, self.width)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def section_place(low: np.ndarray, width: int) -> np.ndarray:
    return (low * np.uint64(width) >> np.uint64(8 * KEY_BYTES)).astype(np.int64)


def sift(docs: DataFrame, least: int, size: int) -> Sieve:
    """Find the runs of two tokens and more that stand ``least`` times in all texts together.

    Only some bytes of each key are shuffled: runs that share them are taken together here, and
    counted exactly later.
    """
    buckets = buckets_for(2 * size)
    width = min(SECTION_BITS, SIEVE_BITS // buckets // 8 * 8)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            token, sizes = read_tokens(part)
            for length, (at, context) in enumerate(suffix_keys(token, sizes)):
                if length:
                    yield by_bucket(*np.unique(chain(context, token[at]), return_counts=True))

    def by_bucket(run: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        edges = np.searchsorted(bucket_of(run, buckets), np.arange(buckets + 1))
        run = run.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        n = np.minimum(n, min(least, 255)).astype(np.uint8)
        pairs = list(zip(edges[:-1], edges[1:]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets)), pa.array([run[a:b].tobytes() for a, b in pairs]),
             pa.array([n[a:b].tobytes() for a, b in pairs])], ["bucket", "runs", "times"])

    def mark(table: pa.Table) -> pa.Table:
        run, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint8) for c in ("runs", "times"))
        # The count stands in the lowest byte of a number, and the key in those above.
        both = np.zeros((len(n), 4), np.uint8)
        both[:, 0], both[:, 1:] = n, run.reshape(-1, KEY_BYTES)
        both = np.sort(both.view("<u4").ravel())
        run, found = (both >> 8).astype(np.uint64), np.zeros(width, bool)
        if len(run):
            first = np.flatnonzero(np.append(True, np.diff(run) != 0))
            times = np.add.reduceat((both & 255).astype(np.int64), first)
            found[section_place(run[first[times >= min(least, 255)]], width)] = True
        return pa.table({"bucket": table["bucket"][:1],
                         "bits": [np.packbits(found, bitorder="little").tobytes()]})

    bits = np.zeros(buckets * width // 8, np.uint8)
    marked = together(rows_with_text(docs).select("text"), size).mapInArrow(
        deal, "bucket long, runs binary, times binary").groupBy("bucket").applyInArrow(
        mark, "bucket long, bits binary")
    for bucket, part in materialize(marked, "sieve").toLocalIterator():
        bits[bucket * width // 8:(bucket + 1) * width // 8] = np.frombuffer(part, np.uint8)
    return Sieve(buckets, width, bits)


COUNTS = {"run": np.uint64, "context": np.uint64, "below": np.uint64, "n": np.uint32}


def count_runs(docs: DataFrame, sieve: Sieve, least: int, size: int) -> DataFrame:
    """(size, run, context, below, n): how often each single token stands in all texts, and each longer
    run that does so ``least`` times. ``below`` is the run without its first token."""
    shared, buckets = docs.sparkSession.sparkContext.broadcast(sieve), buckets_for(2 * size)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            token, sizes = read_tokens(part)
            shorter = np.zeros(len(token), np.uint64)
            for length, (at, context) in enumerate(suffix_keys(token, sizes)):
                run = chain(context, token[at])
                below = shorter[at]
                shorter[at] = run
                if length:
                    keep = shared.value.passes(run)
                    run, context, below = run[keep], context[keep], below[keep]
                    run, first, n = np.unique(run, return_index=True, return_counts=True)
                    columns = [run, context[first], below[first], n.astype(np.uint32)]
                else:
                    run, n = np.unique(run, return_counts=True)
                    columns = [run, run[:0], run[:0], n.astype(np.uint32)]
                edges = np.searchsorted(bucket_of(run, buckets), np.arange(buckets + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(buckets)), pa.array(np.full(buckets, length), pa.int32()),
                     *(pa.array([c[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])])
                       for c in columns)], ["bucket", "size", *COUNTS])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        length = key[1].as_py()
        run, context, below, n = (np.frombuffer(b"".join(table[c].to_pylist()), kind)
                                  for c, kind in COUNTS.items())
        order = np.argsort(run)
        run = run[order]
        first = np.flatnonzero(np.append(True, run[1:] != run[:-1])[:len(run)])
        total = np.add.reduceat(n[order].astype(np.int64), first) if len(run) else np.zeros(0, np.int64)
        if length:
            first, total = first[total >= least], total[total >= least]
            context, below = context[order[first]], below[order[first]]
        else:
            context = below = np.zeros(len(first), np.uint64)
        return pa.table({"size": pa.array(np.full(len(first), length), pa.int32()),
                         **{c: x.view(np.int64) for c, x in zip(COUNTS, (run[first], context, below))},
                         "n": total})

    return together(rows_with_text(docs).select("text"), size).mapInArrow(
        count, "bucket long, size int, run binary, context binary, below binary, n binary").groupBy(
        "bucket", "size").applyInArrow(add, "size int, run long, context long, below long, n long")


@dataclass
class SuffixTree:
    """``factors`` has (run, value): what a run adds to the log10 chance of a text in which every
    token has the log10 chance ``unseen``. All its runs of two tokens and more pass the sieve.
    ``single`` has (run, n), the count of each single token."""

    single: DataFrame
    factors: DataFrame
    sieve: Sieve
    unseen: float


def learn(docs: DataFrame, least: int = 8, divergence: float = 8.0) -> SuffixTree:
    """Suffix tree of all given texts. A state tells the tokens that follow it ``least`` times.

    A context is a state if what it tells gains ``divergence`` nats over the context one token
    shorter, summed over all times it stands. Neither bound depends on the size of the corpus.
    """
    size = text_bytes(docs)
    sieve = sift(docs, least, size)
    runs = materialize(count_runs(docs, sieve, least, size), "runs")
    single = runs.where("size = 0")
    distinct, total = single.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = max(total, 1)
    unseen = math.log10(max(DISCOUNT * distinct, 1) / total)
    chances = single.selectExpr("run AS below", f"(n - {DISCOUNT}D) / {total} AS chance")
    factors = chances.selectExpr("below AS run", f"log10(chance) - ({unseen!r}D) AS value")
    for length in range(1, DEPTH + 1):
        times = runs.where(F.col("size") == length - 1).selectExpr("run AS context", "n AS times")
        told = materialize(
            runs.where(F.col("size") == length).join(chances, "below").join(times, "context")
            .selectExpr("run", "context", "n", "times", "chance AS below",
                        f"(n - {DISCOUNT}D) / times AS own"), "told")
        states = materialize(
            told.groupBy("context").agg(
                F.max("times").alias("times"), F.sum("n").alias("listed"),
                F.sum("own").alias("own"), F.sum("below").alias("below"),
                F.expr("sum(n * ln(own / below))").alias("gain"))
            .selectExpr("*", f"(1 - least(own, 1 - {DISCOUNT}D / times))"
                             " / greatest(1 - below, 0.01D) AS escape")
            .where(F.expr("gain + (times - listed) * ln(escape)") >= divergence)
            .select("context", "escape"), "states")
        # The next level compares with the chances that this one gives, told here or not.
        level = materialize(told.join(states, "context", "left").selectExpr(
            "run AS below", "if(escape IS NULL, below, own) AS chance",
            "log10(own / below / escape) AS value"), "chances")
        chances = level.select("below", "chance")
        factors = factors.unionAll(level.where("value IS NOT NULL").selectExpr("below", "value")).unionAll(
            states.selectExpr("context", "log10(escape)"))
    return SuffixTree(single.select("run", "n"), factors, sieve, unseen)


def count_uses(rows: DataFrame, size: int) -> DataFrame:
    """(run, uses): how often runs stand in all rows, if they are common in some slice of text. Run 0
    has the number of all tokens."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            token, sizes = read_tokens(part)
            found = [(np.zeros(1, np.uint64), np.array([len(token)]))]
            for at, context in suffix_keys(token, sizes):
                run, uses = np.unique(chain(context, token[at]), return_counts=True)
                keep = uses > max(1, COMMON * len(token))
                found.append((run[keep], uses[keep]))
            run, uses = map(np.concatenate, zip(*found))
            yield pa.record_batch({"run": run.view(np.int64), "uses": uses.astype(np.int64)})

    return together(rows.select("text"), size).mapInArrow(count, "run long, uses long").groupBy(
        "run").agg(F.sum("uses").alias("uses"))


@dataclass
class Runs:
    """Sorted keys of runs with their count in the trained rows and their factor."""

    keys: np.ndarray
    n: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> Runs:
        keys = table["run"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return Runs(keys[order], table["n"].to_numpy()[order], table["value"].to_numpy()[order])

    def find(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of keys, and whether they are there."""
        if not len(self.keys):
            return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
        at = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
        return at, self.keys[at] == sought

    def sums(self, at: np.ndarray, doc: np.ndarray, docs: int) -> list[np.ndarray]:
        """Over the runs at some places, for each document: tokens that the trained rows have, log10
        of their counts plus one, and factors."""
        n = self.n[at]
        return [np.bincount(doc, x, docs) for x in (n > 0, np.log10(n + 1), self.value[at])]


#: Of one slice of documents, numbered in their order: either all of them with their sums over common
#: runs, or those numbered ``owners`` or ``docs`` with their runs, later sums, in a bucket.
LISTS = "doc_id array<long>, trained array<boolean>, n_tokens array<long>"
DEALT = ("bucket long, slice long, runs binary, owners binary, n_known array<double>, "
         f"logs array<double>, told array<double>, {LISTS}")
PARTS = f"slice long, docs binary, sums binary, {LISTS}"
SUMS = "doc_id long, trained boolean, n_tokens long, n_known double, logs double, told double"


def deal_runs(part: pa.RecordBatch, sieve: Sieve, common: Runs, buckets: int) -> pa.RecordBatch:
    """The runs of a slice but the common ones with their documents, in one record for each bucket, and
    one record with the documents and their sums over common runs, which goes to any bucket."""
    token, sizes = read_tokens(part)
    owner, docs = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
    sums, rest = np.zeros((3, docs)), []
    for length, (at, context) in enumerate(suffix_keys(token, sizes)):
        run, doc = chain(context, token[at]), owner[at]
        if length:
            keep = sieve.passes(run)
            run, doc = run[keep], doc[keep]
        place, there = common.find(run)
        sums += common.sums(place[there], doc[there], docs)
        rest.append((run[~there], doc[~there]))
    run, doc = (np.concatenate(x) for x in zip(*rest))
    group = bucket_of(run, buckets) * docs + doc
    order = np.argsort(group)
    run, doc, bucket = run[order], doc[order].astype(np.uint32), group[order] // docs
    start = np.flatnonzero(np.diff(bucket, prepend=-1))
    pairs = list(zip(start, np.append(start[1:], len(run))))
    own = part["row"][0].as_py()
    none = [None] * len(pairs)
    return pa.RecordBatch.from_arrays(
        [pa.array([*bucket[start].tolist(), own % buckets], pa.int64()),
         pa.array([own] * (len(pairs) + 1), pa.int64()),
         pa.array([*(run[a:b].tobytes() for a, b in pairs), b""], pa.binary()),
         pa.array([*(doc[a:b].tobytes() for a, b in pairs), None], pa.binary()),
         *(pa.array([*none, x], pa.list_(pa.float64())) for x in sums),
         pa.array([*none, part["doc_id"].to_pylist()], pa.list_(pa.int64())),
         pa.array([*none, part["trained"].to_pylist()], pa.list_(pa.bool_())),
         pa.array([*none, sizes], pa.list_(pa.int64()))],
        ["bucket", "slice", "runs", "owners", "n_known", "logs", "told", "doc_id", "trained", "n_tokens"])


def bucket_sums(dealt: pa.Table, table: pa.Table) -> pa.Table:
    """For each slice, its documents' sums over the runs of a bucket. Records of all documents pass."""
    known = Runs.of(table)
    docs, sums = [], []
    columns = ("runs", "owners", "n_known", "logs", "told")
    for run, owner, *common in zip(*(dealt[c].to_pylist() for c in columns)):
        if owner is None:
            docs.append(None)
            sums.append(np.array(common, float).tobytes())
            continue
        place, there = known.find(np.frombuffer(run, np.uint64))
        doc, within = np.unique(np.frombuffer(owner, np.uint32)[there], return_inverse=True)
        docs.append(doc.tobytes())
        sums.append(np.array(known.sums(place[there], within, len(doc)), float).tobytes())
    return pa.table({"slice": dealt["slice"], "docs": pa.array(docs, pa.binary()), "sums": pa.array(sums, pa.binary()),
                     **{c: dealt[c] for c in ("doc_id", "trained", "n_tokens")}})


def slice_sums(parts: pa.Table) -> pa.Table:
    """The documents of a slice with their sums over all buckets."""
    whole = parts.filter(pc.is_null(parts["docs"])).to_pylist()[0]
    total = np.zeros((3, len(whole["doc_id"])))
    for docs, sums in zip(parts["docs"].to_pylist(), parts["sums"].to_pylist()):
        at = slice(None) if docs is None else np.frombuffer(docs, np.uint32)
        total[:, at] += np.frombuffer(sums, float).reshape(3, -1)
    return pa.table({"doc_id": pa.array(whole["doc_id"], pa.int64()), "trained": pa.array(whole["trained"], pa.bool_()),
                     "n_tokens": pa.array(whole["n_tokens"], pa.int64()),
                     **dict(zip(("n_known", "logs", "told"), total))})


def score(docs: DataFrame, tree: SuffixTree, trained: Column) -> DataFrame:
    """For every row: doc_id, trained (as given), n_tokens (words and one end), n_known (tokens that
    the tree's texts have), train_tokens (all tokens there), base_score (log10 chance under their add-one
    smoothed counts) and score (log10 chance under the tree).

    A null or empty text is one end. Repeated rows are scored each.
    """
    size = text_bytes(docs)
    buckets = buckets_for(2 * size)
    rows = rows_with_text(docs, trained.alias("trained"))
    uses = materialize(count_uses(rows, size), "uses")
    table = materialize(
        tree.single.selectExpr("run", "n", "0L AS uses", "0D AS value")
        .unionAll(uses.where("run <> 0").selectExpr("run", "0L", "uses", "0D"))
        .unionAll(tree.factors.selectExpr("run", "0L", "0L", "value"))
        .groupBy("run").agg(*(F.sum(c).alias(c) for c in ("n", "uses", "value"))), "run-table")
    distinct, count = (x or 0 for x in table.agg(F.sum((F.col("n") > 0).cast("long")), F.sum("n")).first())
    uses = (uses.where("run = 0").head() or (0, 0))[1]
    is_common = F.col("uses") > COMMON * uses
    sc = docs.sparkSession.sparkContext
    common = sc.broadcast(Runs.of(table.where(is_common).select("run", "n", "value").toArrow()))
    sieve = sc.broadcast(tree.sieve)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            yield deal_runs(part, sieve.value, common.value, buckets)

    dealt = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(deal, DEALT)
    others = table.where(~is_common).select(
        F.shiftright(F.shiftrightunsigned("run", 32) * buckets, 32).cast("long").alias("bucket"),
        "run", "n", "value")
    sums = (dealt.groupBy("bucket").cogroup(others.groupBy("bucket"))
            .applyInArrow(bucket_sums, PARTS)
            .groupBy("slice").applyInArrow(slice_sums, SUMS))
    return sums.select(
        "doc_id", "trained", "n_tokens", F.round("n_known").cast("long").alias("n_known"),
        F.lit(count).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(count + distinct + 1)).alias("base_score"),
        (F.col("told") + F.col("n_tokens") * tree.unseen).alias("score"))
