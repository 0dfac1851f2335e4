"""Shuffled shards, whitened embeddings and repaired conversations against plain versions."""

import hashlib
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest

from streamenrich.llm import conversations, shuffling, whitening


def test_shards_hold_every_row_once_in_random_order(spark, run_dir):
    # place and n clash with names that the operator uses itself.
    rows = [(i, None if i % 50 == 0 else f"text {i}", i * 2, "n") for i in range(2000)]
    rows += [(7, "text 7", 14, "n")] * 3 + [(None, "", 1, "n"), (None, None, 2, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, n string").repartition(5)
    placed = shuffling.with_slots(shuffling.write_shards(docs, f"{run_dir}/shards", 4, bucket_bytes=2000))
    found = placed.select("doc_id", "text", "n", "shard", "slot", "bucket").collect()
    assert Counter((r.doc_id, r.text, r.n) for r in found) == Counter((i, t, n) for i, t, _, n in rows)
    for shard in range(4):
        mine = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in mine] == list(range(len(mine))) and 400 < len(mine) < 600
        assert len({r.bucket for r in mine}) > 1
        ids = [r.doc_id for r in mine if r.doc_id is not None]
        # Shuffled rows have as many rises as falls.
        assert abs(np.mean(np.diff(ids) > 0) - 0.5) < 0.1
    again = shuffling.with_slots(shuffling.write_shards(docs.repartition(2), f"{run_dir}/again", 4,
                                                        bucket_bytes=2000))
    assert {(r.doc_id, r.text, r.slot) for r in found} == {
        (r.doc_id, r.text, r.slot) for r in again.select("doc_id", "text", "slot").collect()}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    moved = ids.select(shuffling.shard_of(8).alias("a"), shuffling.shard_of(9).alias("b")).collect()
    assert all(r.b in (r.a, 8) for r in moved) and 250 < sum(r.b == 8 for r in moved) < 420


def test_fisher_yates_reaches_all_orders_equally():
    import pyarrow as pa
    rows = pa.table({"mark": [3, 1, 2], "bucket": [0, 0, 0], "v": ["c", "a", "b"]})
    seen = Counter("".join(shuffling.fisher_yates(seed)(rows)["v"].to_pylist()) for seed in range(3000))
    assert len(seen) == 6 and min(seen.values()) > 400


def test_empty_shards(spark, run_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shuffling.with_slots(shuffling.write_shards(docs, f"{run_dir}/none")).count() == 0


SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def whitened(spark, vectors, components=4):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)], SCHEMA)
    found = whitening.whitened_components(table, components).collect()
    return {(r.vec_id, r.component): r for r in found}


@pytest.mark.parametrize("kind", ["plain", "dependent", "far"])
def test_whitening_equals_eigenvectors_of_the_covariance(spark, kind):
    source = np.random.default_rng(3)
    points = source.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2]
    if kind == "dependent":
        points[:, 4], points[:, 5] = points[:, 0], 1.5
    if kind == "far":
        points[:, 2] += 50_000
    points = points.astype(np.float32)
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    found = whitened(spark, [p.tolist() for p in points] + [points[0].tolist()] * 40 + odd)
    x = np.floor(points.astype(float) * 256).astype(np.int64)
    assert len(np.unique(x, axis=0)) == 300
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    assert {i for i, _ in found} == set(range(340))
    for k in range(1, 5):
        want = centred @ vectors[:, -k] / np.sqrt(values[-k])
        got = np.array([found[i, k].whitened for i in range(300)])
        assert np.abs(got - want * np.sign(got[0] * want[0])).max() < 1e-7
        assert found[0, k].explained == pytest.approx(values[-k] / values.sum())
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert [found[i, 1].deviation for i in range(300)] == exact
    assert found[0, 1].n == 300 and found[0, 1].identity_error < 1e-9 and found[339, 2].whitened == found[0, 2].whitened


def test_whitening_without_enough_vectors(spark):
    assert whitened(spark, []) == {} and whitened(spark, [None]) == {}
    assert whitened(spark, [[1.0, 2.0]] * 3) == {}
    line = whitened(spark, [[1.0, 2.0], [2.0, 2.0]])
    assert sorted(line) == [(0, 1), (1, 1)] and abs(line[0, 1].whitened) == pytest.approx(1)


def plain_edits(codes):
    """Least (cost, edits) by going through all ways from every message on."""
    @lru_cache(maxsize=None)
    def rest(i, state, inserts):
        found = [(0, "")] if i == len(codes) and state in (0, 3) else []
        fits = 3 if state == 2 else 2
        if inserts < 3:
            found.append((5, "I", i, fits, inserts + 1))
        if i < len(codes):
            fault, initial = divmod(codes[i], 4)
            found.append((2, "D", i + 1, state, 0))
            if fault < 2:
                found.append((1 + 5 * fault, "R", i + 1, fits, 0))
                after = {0: 1, 1: 2, 2: 3}.get(initial)
                if after == fits or after == 1 and state == 0:
                    found.append((5 * fault, "K", i + 1, after, 0))
        ways = [f if len(f) == 2 else (f[0] + more[0], f[1] + more[1])
                for f in found for more in ([(0, "")] if len(f) == 2 else [rest(*f[2:])]) if more]
        return min(ways, default=None)
    return rest(0, 0, 0)


def test_cheapest_edits_equal_all_ways():
    source = random.Random(5)
    for _ in range(3000):
        # Fault: 0 none, 1 cut off, 2 to be deleted; initial: s, u, a or another.
        codes = bytes(4 * source.choice([0, 0, 0, 1, 2]) + source.choice([0, 1, 1, 2, 2, 3])
                      for _ in range(source.randrange(14)))
        assert conversations.cheapest_edits(codes) == plain_edits(codes), codes


def test_a_very_long_conversation():
    # User and assistant in turns, and a question without an answer.
    assert conversations.cheapest_edits(bytes([1, 2] * 100_000 + [1])) == (2, "K" * 200_000 + "D")


def test_repaired_messages(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "tool", "Hello."),
            (1, 5, "user", "And"), (1, None, "user", None), (2, 3, None, " \n"), (3, 0, "user", "Why?")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, step int")
    known = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair_reports(table, known).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 4, 7, "DKKDRD")
    assert (found[2].audit, found[2].gaps, found[4].audit, found[4].cost) == ("D", 0, "", 0)
    left = sorted(map(tuple, conversations.repair_messages(table).collect()))
    assert left == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    lines = "\n".join(f"{r[2]}:{r[3]}" for r in left)
    assert found[1].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert found[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert conversations.repair_reports(table.where("false")).count() == 0
