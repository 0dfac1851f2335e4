"""Step-test jobs against a row-by-row oracle over the odd tables and built edge cases."""

import datetime as dt
import math
from collections import Counter, defaultdict

from streamenrich.operators import assessments as A
from streamenrich.plans import assessments as P
from tests import brute
from tests.builders import taps_df


def _taps(odd_dir):
    return brute.rows(f"{odd_dir}/step_taps.parquet")


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def test_completed_and_abandoned_match_oracle(spark, odd_dir):
    taps = _taps(odd_dir)
    want = {k: (c, _naive(s), _naive(f), ms) for k, (c, s, f, ms) in brute.completed(taps).items()}
    got = {r.test_id: (r.customer, r.started_at, r.finished_at, r.duration_ms)
           for r in P.completed_assessments(spark, odd_dir).collect()}
    assert got == want
    tests = brute.tests_of(taps)
    want_ab = {k: (brute.test_customer(ts), len(ts), _naive(ts[0]["step_time"]),
                   _naive(ts[-1]["step_time"])) for k, ts in tests.items() if len(ts) < 30}
    got_ab = {r.test_id: (r.customer, r.steps, r.started_at, r.last_step_at)
              for r in P.abandoned_assessments(spark, odd_dir).collect()}
    assert got_ab == want_ab


def test_cadence_matches_oracle(spark, odd_dir):
    tests = brute.tests_of(_taps(odd_dir))
    got = {r.test_id: r for r in P.step_cadence_stats(spark, odd_dir).collect()}
    assert set(got) == {k for k, ts in tests.items() if len(ts) >= 30}
    for k, r in list(got.items())[:300]:
        ts = tests[k][:30]
        gaps = [(b["step_time"] - a["step_time"]).total_seconds() for a, b in zip(ts, ts[1:])]
        mean = sum(gaps) / 29
        sd = math.sqrt(sum((g - mean) ** 2 for g in gaps) / 28)
        assert math.isclose(r.mean_gap_s, mean, abs_tol=1e-9)
        assert math.isclose(r.sd_gap_s, sd, rel_tol=1e-9, abs_tol=1e-9)
        assert r.max_gap_s == max(gaps)


def test_scorable_and_summary_match_oracle(spark, odd_dir):
    done = brute.completed(_taps(odd_dir))
    per_customer = defaultdict(list)
    for k, (c, s, f, ms) in done.items():
        if c is not None:
            per_customer[c].append((f, k, ms))
    want = {}
    for c, ts in per_customer.items():
        for no, (f, k, ms) in enumerate(sorted(ts), start=1):
            if no >= 4:
                want[k] = (c, no)
    got = {r.test_id: (r.customer, r.assessment_no)
           for r in P.scorable_assessments(spark, odd_dir).collect()}
    assert got == want
    summary = {r.customer: r for r in P.customer_assessment_summary(spark, odd_dir).collect()}
    for c, ts in per_customer.items():
        durations = sorted(ms for _, _, ms in ts)
        assert summary[c].completed == len(ts)
        assert summary[c].median_duration_ms == durations[math.ceil(len(durations) / 2) - 1]


def test_sessions_match_oracle(spark, odd_dir):
    taps = [t for t in brute.distinct_taps(_taps(odd_dir)) if t["customer"] is not None]
    by_customer = defaultdict(list)
    for t in taps:
        by_customer[t["customer"]].append(t)
    want = Counter()
    for c, ts in by_customer.items():
        ts.sort(key=lambda t: (t["step_time"], t["tap_id"]))
        session = [ts[0]]
        for prev, t in zip(ts, ts[1:]):
            if t["step_time"] - prev["step_time"] > dt.timedelta(minutes=30):
                want[(c, _naive(session[0]["step_time"]), _naive(session[-1]["step_time"]),
                      len(session), len({s["test_id"] for s in session}))] += 1
                session = []
            session.append(t)
        want[(c, _naive(session[0]["step_time"]), _naive(session[-1]["step_time"]),
              len(session), len({s["test_id"] for s in session}))] += 1
    got = Counter(tuple(r) for r in P.tap_sessions(spark, odd_dir).collect())
    assert got == want


def test_built_edge_cases(spark):
    rows = [(i, 1, "a@x" if i else None, i * 0.5, 0) for i in range(32)]       # 32 taps
    rows += [(5, 1, "a@x", 2.5, 0)]                                             # copy of tap 5
    rows += [(100 + i, 2, "b@x", 0.0, 0) for i in range(30)]                    # shared times
    rows += [(200 + i, 3, "c@x", i, 2000) for i in range(10)]                   # abandoned, late
    taps = taps_df(spark, rows)
    done = {r.test_id: r for r in A.completed_assessments(taps).collect()}
    assert set(done) == {1, 2}
    assert done[1].customer == "a@x" and done[1].duration_ms == 29 * 30_000
    assert done[2].duration_ms == 0
    late = {r.tap_date: r for r in A.late_taps(taps).collect()}
    assert sum(r.taps for r in late.values()) == 72
    assert sum(r.late_taps for r in late.values()) == 10
    sessions = A.tap_sessions(taps).collect()
    assert sorted((r.customer, r.taps) for r in sessions) == [("a@x", 31), ("b@x", 30),
                                                              ("c@x", 10)]


def test_score_coverage_counts(spark, odd_dir):
    from collections import Counter as C

    # A producer that resends a score repeats its value and date.
    sent = {(r.test_id, r.score, r.risk_date)
            for r in P.score_to_assessment(spark, odd_dir).collect() if r.test_id is not None}
    attached = C(test_id for test_id, _, _ in sent)
    scorable = {r.test_id for r in P.scorable_assessments(spark, odd_dir).collect()}
    want = {t: attached.get(t, 0) for t in scorable if attached.get(t, 0) != 1}
    got = {r.test_id: r.scores for r in P.score_coverage(spark, odd_dir).collect()}
    assert got == want


def test_sessions_order_minutes_not_taps(spark):
    start = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(seconds=i) for i in range(50)]
    taps = spark.createDataFrame([(i, 1, "a", t, t) for i, t in enumerate(times)],
                                 "tap_id long, test_id long, customer string, step_time timestamp, received_at timestamp")
    sessions = A.tap_sessions(taps)
    assert [(r.taps, r.tests) for r in sessions.collect()] == [(50, 1)]
    assert spark.read.parquet(*sessions.inputFiles()).count() == 1
