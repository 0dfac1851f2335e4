"""Risk landing, retries, latest scores, trends, histograms and estimates."""

import math
from collections import defaultdict

from streamenrich.operators import risk
from streamenrich.operators.landing import land_risk
from streamenrich.plans import risk as P
from tests import brute
from tests.builders import record, records_df


def test_landing_validation(spark):
    # Made-up risk records for the test, most deliberately invalid.
    values = ['{"customer":"a","score":7,"riskDate":"2026-03-01T10:00:00.123Z"}',
              '{"customer":"a","score":"28.5","riskDate":"2026-03-01T10:00:00Z"}',
              '{"customer":"a","score":"x","riskDate":"2026-03-01T10:00:00Z"}',
              '{"customer":"a","score":1,"riskDate":"2026-03-01 10:00:00"}',
              '{"customer":"a","score":1,"riskDate":"2026-02-30T10:00:00Z"}',
              '{"score":1,"riskDate":"2026-03-01T10:00:00Z"}', 'nope',
              '{"customer":"a","score":"NaN","riskDate":"2026-03-01T10:00:00Z"}']
    rows = [record(v, i, topic="risk-scores") for i, v in enumerate(values)]
    rows.append(rows[0])                                   # a landing copy
    landed, quarantine = land_risk(records_df(spark, rows))
    assert sorted((r.offset, r.score) for r in landed.collect()) == [(0, 7.0), (1, 28.5)]
    reasons = {r.offset: r.reason for r in quarantine.collect()}
    assert reasons == {2: "bad_score", 3: "bad_risk_date", 4: "bad_risk_date",
                       5: "missing_customer", 6: "unparsable_value", 7: "bad_score"}


def test_dedup_and_latest_match_oracle(spark, odd_dir):
    events = brute.rows(f"{odd_dir}/risk_events.parquet")
    groups = defaultdict(list)
    for r in events:
        c, s, d = brute.risk_fields(r["value"])
        if c is not None and d is not None:
            groups[(c, s, d)].append((r["partition"], r["offset"]))
    got = {(r.customer, r.score, r.riskDate): (r.copies, r.first_partition, r.first_offset)
           for r in P.risk_events_dedup(spark, odd_dir).collect()}
    assert got == {k: (len(v), *min(v)) for k, v in groups.items()}
    latest = P.latest_risk_per_customer(spark, odd_dir).collect()
    landed = P.landed_risk(spark, odd_dir).collect()
    by_c = defaultdict(list)
    for r in landed:
        by_c[r.customer].append(r)
    for r in latest:
        best = max(by_c[r.customer], key=lambda x: (x.risk_date, x.partition, x.offset))
        assert (r.score, r.risk_date, r.scores) == (best.score, best.risk_date,
                                                    len(by_c[r.customer]))


def test_trend_running_mean(spark, odd_dir):
    rows = P.risk_score_trend(spark, odd_dir).collect()
    by_c = defaultdict(list)
    for r in rows:
        by_c[r.customer].append(r)
    for rs in by_c.values():
        rs.sort(key=lambda r: r.seq)
        assert [r.seq for r in rs] == list(range(1, len(rs) + 1))
        for i, r in enumerate(rs):
            assert r.prev_score == (rs[i - 1].score if i else None)
            assert math.isclose(r.running_mean, sum(x.score for x in rs[:i + 1]) / (i + 1))
    arrays = {r.customer: r for r in P.risk_history_arrays(spark, odd_dir).collect()}
    for c, rs in by_c.items():
        assert arrays[c].scores == [r.score for r in rs] and arrays[c].n == len(rs)


def test_histogram_shares_and_estimates(spark, odd_dir):
    hist = P.risk_score_histogram(spark, odd_dir).collect()
    months = defaultdict(float)
    for r in hist:
        months[r.month] += r.share
    assert all(math.isclose(v, 1.0) for v in months.values())
    landed = P.landed_risk(spark, odd_dir)
    exact = {r.risk_day: r.n for r in landed.groupBy(
        risk.utc_date("risk_date").alias("risk_day")).agg(
        risk.F.count_distinct("customer").alias("n")).collect()}
    for r in P.approx_daily_scored_customers(spark, odd_dir).collect():
        n = exact[r.risk_day]
        assert r.approx_customers == n if n < 100 else abs(r.approx_customers - n) <= 0.05 * n
