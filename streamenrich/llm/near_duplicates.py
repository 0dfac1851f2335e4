"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Texts with the same shingles are one set. Shingles that a single set has cannot link it, so sets
with too many of them are done. The rest is joined with a token-group matrix: similar sets are
partitioned into groups of bounded size, each group has the union of its members' shingles, and a
set is compared with the members of a group only if it has enough shingles in common with that
union. Links inside groups are found first. Afterwards a set queries other groups only where one of
its rarest shingles stands in a set that it isn't connected with; every similar pair shares one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from ..operators.components import connected_components
from .text import (
    WordHashes,
    bucket_of,
    buckets_for,
    rows_with_text,
    slices,
    spread,
    text_bytes,
)

WIDTH = 5
PERCENT = 80
GROUP = 200
QUERIES = 1000
SEEDS = tuple(np.uint64(s) for s in (0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


def shingles(word: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of WIDTH words; fewer words are one run."""
    width = min(WIDTH, len(word))
    if not width:
        return word
    value = np.full(len(word) - width + 1, width, np.uint64)
    for i in range(width):
        value = spread(value * np.uint64(0x9E3779B97F4A7C15) + word[i:len(word) - width + 1 + i])
    return np.unique(value)


def needed(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of n has in common with any similar set, at least."""
    return -(-n * PERCENT // 100)


SLICE = 6 << 20
DEALT = "bucket long, keys binary, owners binary, sizes binary, totals binary"


def named_sets(part: pa.RecordBatch, hashes: WordHashes) -> tuple[list[np.ndarray], np.ndarray,
                                                                 np.ndarray]:
    """Shingles of each text, their number, and a hash of them all that names the set."""
    found = [shingles(hashes.of(t.lower().split())) for t in part["text"].to_pylist()]
    n = np.array(list(map(len, found)), np.int64)
    return found, n, spread(np.array([spread(x).sum() for x in found], np.uint64)
                            + n.astype(np.uint64))


def name_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for part in slices(batches, SLICE):
        _, n, names = named_sets(part, hashes)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(n), pa.array(names.view(np.int64))],
            ["doc_id", "n_shingles", "set"])


def deal_sets(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles by hash bucket with the sets they belong to; copies within a slice are dealt once."""
    hashes = WordHashes()
    for part in slices(batches, SLICE):
        found, n, names = named_sets(part, hashes)
        _, once = np.unique(names, return_index=True)
        once = once[n[once] > 0]
        if len(once):
            key = np.concatenate([found[i] for i in once])
            owner = np.repeat(names[once], n[once])
            total = np.repeat(n[once], n[once])
            place = bucket_of(key, buckets)
            order = np.argsort(place, kind="stable")
            key, owner, total, place = key[order], owner[order], total[order], place[order]
            edges = np.searchsorted(place, np.arange(buckets + 1))
            for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if a < b:
                    first = np.flatnonzero(np.append(True, owner[a + 1:b] != owner[a:b - 1]))
                    yield record(bucket, key[a:b], owner[a:b][first],
                                 np.diff(np.append(first, b - a)), total[a:b][first])


def record(bucket: int, key: np.ndarray, owner: np.ndarray, size: np.ndarray, total: np.ndarray,
           ) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int64()), pa.array([key.tobytes()]), pa.array([owner.tobytes()]),
         pa.array([size.astype(np.uint32).tobytes()]),
         pa.array([total.astype(np.uint32).tobytes()])], [f.split()[0] for f in DEALT.split(", ")])


def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


SHARED = "bucket long, set binary, n binary, size binary, keys binary, counts binary"


def shared_shingles(table: pa.Table, buckets: int) -> pa.Table:
    """Of a bucket's shingles those that several sets have, with the number of sets, dealt by set."""
    size = joined(table, "sizes", np.uint32)
    key = joined(table, "keys", np.uint64)
    owner = np.repeat(joined(table, "owners", np.uint64), size)
    total = np.repeat(joined(table, "totals", np.uint32), size)
    order = np.lexsort((owner, key))
    key, owner, total = key[order], owner[order], total[order]
    fresh = np.append(True, (np.diff(key) != 0) | (np.diff(owner) != 0))[:len(key)]
    key, owner, total = key[fresh], owner[fresh], total[fresh]
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    count = count[place]
    keep = count > 1
    key, owner, total, count = key[keep], owner[keep], total[keep], count[keep]
    to = bucket_of(owner, buckets)
    order = np.lexsort((owner, to))
    key, owner, total, count, to = (x[order] for x in (key, owner, total, count, to))
    rows = []
    edges = np.searchsorted(to, np.arange(buckets + 1))
    for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a < b:
            first = np.flatnonzero(np.append(True, np.diff(owner[a:b]) != 0))
            rows.append((bucket, owner[a:b][first].tobytes(), total[a:b][first].tobytes(),
                         np.diff(np.append(first, b - a)).astype(np.uint32).tobytes(),
                         key[a:b].tobytes(), np.minimum(count[a:b], 65_535).astype(np.uint16).tobytes()))
    return table_of(rows, SHARED)


def table_of(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "int": pa.int32(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(list(c), kinds[kind])
                     for (name, kind), c in zip(fields, columns)})


CANDIDATES = "set long, n long, keys binary, rare binary, first_least long"


def candidates(table: pa.Table) -> pa.Table:
    """Sets with enough shared shingles to have a similar one: their shared shingles, sorted, and
    the rarest of them, one of which each similar set has among its own rarest."""
    size = joined(table, "size", np.uint32)
    owner, n = (np.repeat(joined(table, c, k), size) for c, k in (("set", np.uint64), ("n", np.uint32)))
    key, count = joined(table, "keys", np.uint64), joined(table, "counts", np.uint16)
    order = np.lexsort((key, count, owner))
    key, owner, n = key[order], owner[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, np.diff(owner) != 0))[:len(owner)]
    rows = []
    for a, b in zip(first, np.append(first[1:], len(owner))):
        spare = b - a - int(needed(n[a]))
        if spare >= 0:
            rows.append((int(owner[a].view(np.int64)), int(n[a]), np.sort(key[a:b]).tobytes(),
                         key[a:a + spare + 1].tobytes(),
                         int(spread(key[a:b] ^ SEEDS[0]).min().view(np.int64))))
    return table_of(rows, CANDIDATES)


def overlaps(queries: list[np.ndarray], members: list[np.ndarray]) -> np.ndarray:
    """Common shingles of each query and each member, as a matrix product."""
    known = np.unique(np.concatenate(members))
    out = np.zeros((len(queries), len(members)), np.int64)
    at_m = [np.searchsorted(known, m) for m in members]
    at_q = [np.searchsorted(known, np.intersect1d(q, known, assume_unique=True)) for q in queries]
    for start in range(0, len(known), 8192):
        block = [np.zeros((len(x), 8192), np.float32) for x in (queries, members)]
        for matrix, places in zip(block, (at_q, at_m)):
            for i, place in enumerate(places):
                inside = place[np.searchsorted(place, start):np.searchsorted(place, start + 8192)]
                matrix[i, inside - start] = 1
        out += np.rint(block[0] @ block[1].T).astype(np.int64)
    return out


def spanning(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect the same nodes, one fewer than there are nodes in each component."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in links:
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def open_group(table: pa.Table) -> pa.Table:
    """Links (a, b) between a group's members and from its queries to members.

    A query is compared only if it has enough shingles in common with the union of the group.
    """
    query = table["query"].to_numpy(zero_copy_only=False).astype(bool)
    sets, n = table["set"].to_numpy(), table["n"].to_numpy()
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    members = np.flatnonzero(~query)
    found: list[tuple[int, int]] = []
    if not len(members):
        return table_of([], "a long, b long")
    if query.any():
        union = np.unique(np.concatenate([keys[i] for i in members]))
        asked = np.array([i for i in np.flatnonzero(query)
                          if np.isin(keys[i], union, assume_unique=True).sum() >= needed(n[i])], int)
    else:
        asked = members
    for start in range(0, len(asked), 512):
        some = asked[start:start + 512]
        common = overlaps([keys[i] for i in some], [keys[i] for i in members])
        union_size = n[some][:, None] + n[members][None, :] - common
        q, m = np.nonzero(100 * common >= PERCENT * union_size)
        found += zip(sets[some[q]].tolist(), sets[members[m]].tolist())
    return table_of(spanning(found), "a long, b long")


def grouped(sets: DataFrame, key: str) -> DataFrame:
    """Split sets with the same ``key`` into groups (key, part) of about GROUP. The key's smallest
    set is their pivot."""
    sizes = sets.groupBy(key).agg(F.count("set").alias("members"), F.min("set").alias("least_set"))
    parts = F.ceil(F.col("members") / GROUP)
    return sets.join(sizes, key).select(
        *sets.columns, parts.alias("parts"), F.pmod(F.xxhash64("set"), parts).alias("part"),
        (F.col("set") == F.col("least_set")).alias("pivot"))


def similar_links(sets: DataFrame, buckets: int) -> DataFrame:
    """Links between similar sets, enough to connect every pair of them."""
    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, raw in enumerate(batch["keys"].to_pylist()):
                key = np.frombuffer(raw, np.uint64)
                least = [int(spread(key ^ s).min().view(np.int64)) for s in SEEDS]
                rows = batch.slice(i, 1).select(["set", "n", "keys"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least), *(pa.array(rows[c].to_pylist() * len(SEEDS), rows[c].type)
                                        for c in ("set", "n", "keys"))], ["least", "set", "n", "keys"])

    links = "a long, b long"
    alike = grouped(sets.mapInArrow(signatures, "least long, set long, n long, keys binary"), "least")
    # The pivot joins all groups of its key, and so connects them.
    alike = alike.withColumn("part", F.explode(F.when(F.col("pivot"), F.sequence(
        F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("part"))))
    inside = materialize(alike.withColumn("query", F.lit(False)).groupBy("least", "part")
                         .applyInArrow(open_group, links), "links")
    known = connected_components(inside.unionAll(sets.select(F.col("set").alias("a"),
                                                             F.col("set").alias("b"))))
    homes = grouped(sets.withColumn("least", F.col("first_least")), "least").withColumn(
        "home", F.xxhash64("least", "part")).select(*sets.columns, "home")
    placed = materialize(homes.join(known.withColumnRenamed("node", "set"), "set"), "placed")

    def deal_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [np.frombuffer(x, np.uint64) for x in batch["rare"].to_pylist()]
            size = list(map(len, rare))
            key = np.concatenate(rare) if rare else np.zeros(0, np.uint64)
            own, home, component = (np.repeat(batch[c].to_numpy(), size)
                                    for c in ("set", "home", "component"))
            to = bucket_of(key, buckets)
            for bucket in np.unique(to):
                at = to == bucket
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(bucket)]), *(pa.array([x[at].tobytes()])
                                               for x in (key, own, home, component))],
                    ["bucket", "keys", "sets", "homes", "components"])

    def queries(table: pa.Table) -> pa.Table:
        """(set, home) if both have a common rare shingle, the home comes before the set's own, and
        it has a set of another component with that shingle."""
        key = joined(table, "keys", np.uint64)
        columns = [joined(table, c, np.int64) for c in ("sets", "homes", "components")]
        order = np.lexsort((columns[1], key))
        key, (own, home, component) = key[order], (x[order] for x in columns)
        first = np.flatnonzero(np.append(True, np.diff(key) != 0))
        found = set()
        for a, b in zip(first, np.append(first[1:], len(key))):
            c, h = component[a:b], home[a:b]
            if c.min() != c.max() and h[0] != h[-1]:
                at = np.flatnonzero(np.append(True, np.diff(h) != 0))
                low, high = np.minimum.reduceat(c, at), np.maximum.reduceat(c, at)
                for target, x, y in zip(h[at].tolist(), low, high):
                    asks = (h > target) & ((c != x) | (c != y))
                    found.update((s, target) for s in own[a:b][asks].tolist())
        return table_of(sorted(found), "set long, home long")

    asked = (placed.select("set", "home", "component", "rare").mapInArrow(
        deal_rare, "bucket long, keys binary, sets binary, homes binary, components binary")
        .groupBy("bucket").applyInArrow(queries, "set long, home long").distinct())
    asked = materialize(asked, "queries")
    # A group with many queries is opened in several tasks, each with all its members.
    turns = asked.groupBy("home").agg(F.ceil(F.count("set") / QUERIES).alias("turns"))
    members = placed.join(turns, "home").select(
        "home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"),
        "set", "n", "keys", F.lit(False).alias("query"))
    asking = asked.join(turns, "home").join(placed.select("set", "n", "keys"), "set").select(
        "home", F.pmod(F.xxhash64("set"), F.col("turns")).alias("turn"), "set", "n", "keys",
        F.lit(True).alias("query"))
    across = members.unionAll(asking).groupBy("home", "turn").applyInArrow(open_group, links)
    return inside.unionAll(across)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Two texts link if their sets of 5-word shingles have a Jaccard similarity of 0.8 or more;
    component_id is the smallest doc_id that links reach. A text of fewer words is one shingle; a
    null text, or one without words, links with nothing. Rows that share a doc_id keep their own
    component.
    """
    rows = rows_with_text(docs)
    buckets = buckets_for(int(1.5 * text_bytes(rows)), 12 << 20)
    sets = materialize(
        rows.mapInArrow(lambda batches: deal_sets(batches, buckets), DEALT)
        .groupBy("bucket").applyInArrow(lambda t: shared_shingles(t, buckets), SHARED)
        .groupBy("bucket").applyInArrow(candidates, CANDIDATES), "candidates")
    known = connected_components(similar_links(sets, buckets))
    named = rows.mapInArrow(name_sets, "doc_id long, n_shingles long, set long")
    placed = named.join(known.withColumnRenamed("node", "set"), "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set").alias("component"))
    placed = materialize(placed, "placed")
    least = placed.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id"))
