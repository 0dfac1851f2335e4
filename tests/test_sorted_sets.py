"""Sorted sets rebuilt from the feed, rank ranges and heavy keys."""

import re
from collections import Counter, defaultdict


from streamenrich.operators import sorted_sets
from streamenrich.plans import sorted_sets as P
from tests import brute


def _snapshot_oracle(odd_dir):
    changes = brute.rows(f"{odd_dir}/change_feed.parquet")
    by_row = {(r["partition"], r["offset"]): r["timestamp"] for r in changes}
    last = {}
    for (p, o, set_key, pos, member, score), _ in brute.decoded_entries(changes).items():
        if set_key is None or member is None:
            continue
        order = (by_row[(p, o)], p, o, pos)
        if (set_key, member) not in last or last[(set_key, member)][0] < order:
            last[(set_key, member)] = (order, score)
    return {k: v[1] for k, v in last.items()}


def test_snapshot_matches_oracle(spark, odd_dir):
    got = {(r.set_key, r.member): r.score
           for r in P.sorted_set_snapshot(spark, odd_dir).collect()}
    assert got == _snapshot_oracle(odd_dir)


def test_ranges_match_zrange(spark, odd_dir):
    sets = defaultdict(list)
    for (set_key, member), score in _snapshot_oracle(odd_dir).items():
        if score is not None:
            sets[set_key].append((score, member.encode("utf-8"), member))
    for start, stop in ((0, -1), (1, 3), (-3, -1), (5, 2), (-1000, 1)):
        want = set()
        for set_key, members in sets.items():
            ranked = sorted(members)
            n = len(ranked)
            lo, hi = start + n if start < 0 else start, stop + n if stop < 0 else stop
            for pos in range(max(lo, 0), min(hi, n - 1) + 1):
                want.add((set_key, pos, ranked[pos][2], ranked[pos][0]))
        got = {tuple(r) for r in P.sorted_set_range(spark, odd_dir, start, stop).collect()}
        assert got == want, (start, stop)


def test_first_ranks_open_only_their_parts(spark, run_dir):
    sets = spark.range(20_000).selectExpr("if(id % 10 = 0, 'small', 'huge') AS set_key",
                                          "concat('m', id) AS member", "CAST(id AS DOUBLE) AS score")
    sorted_sets.build_rank_index(sets, run_dir + "/index", rows_per_part=1000)
    first = sorted_sets.read_ranks(spark, run_dir + "/index", 0, 9)
    plan = first._jdf.queryExecution().executedPlan().toString()
    opened = re.search(r"PartitionFilters: \[[^\]]*part#\d+L? IN \(([\d,]+)\)", plan)[1].split(",")
    assert len(opened) <= 3 and first.count() == 20
    ranks = {(r.set_key, r.pos): r.score for r in first.collect()}
    assert ranks["small", 9] == 90 and ranks["huge", 9] == 11
    last = sorted_sets.read_ranks(spark, run_dir + "/index", -1, -1)
    assert {(r.set_key, r.pos, r.member) for r in last.collect()} == {
        ("small", 1999, "m19990"), ("huge", 17_999, "m19999")}


def test_heavy_keys_bounds(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 60 + [(f"k{i}",) for i in range(2000)]
    keys = spark.createDataFrame(rows, "key string").repartition(7)
    total = len(rows)
    got = {r.key: r.approx_records for r in sorted_sets.heavy_keys(keys, counters=1000).collect()}
    exact = Counter(r[0] for r in rows)
    assert "hot" in got and "warm" in got
    for k, approx in got.items():
        assert exact[k] <= approx <= exact[k] + 4 * total / 1000
        assert exact[k] >= 0.005 * total


def test_sizes(spark, odd_dir):
    snap = _snapshot_oracle(odd_dir)
    got = {r.set_key: (r.members, r.scored) for r in P.sorted_set_sizes(spark, odd_dir).collect()}
    want = defaultdict(lambda: [0, 0])
    for (set_key, _), score in snap.items():
        want[set_key][0] += 1
        want[set_key][1] += score is not None
    assert got == {k: tuple(v) for k, v in want.items()}
