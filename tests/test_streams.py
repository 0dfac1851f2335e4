"""Streams equal batch for any split and order of portions, and survive restarts."""

import os
from collections import Counter

from pyspark.sql import functions as F

from streamenrich.operators import decode
from streamenrich.sources import publish, read_table
from streamenrich.streaming import jobs
from streamenrich.streaming.tables import read_latest
from tests.builders import envelope, profile, record, records_df, risk, taps_df

NOW = {"availableNow": True}


def _portions(df, n):
    return [df.where(F.pmod(F.col("offset"), F.lit(n)) == i) for i in range(n)]


def test_birth_years_stream_in_portions(spark, odd_dir, run_dir):
    changes = read_table(spark, odd_dir, "change_feed")
    topic = f"{run_dir}/topic"
    for part in reversed(_portions(changes, 3)):
        publish(part, topic)
    q = jobs.birth_years_stream(spark, topic, f"{run_dir}/out", f"{run_dir}/ck",
                                {"availableNow": True})
    jobs.await_done(q, 600)
    got = Counter(tuple(r) for r in spark.read.parquet(f"{run_dir}/out").collect())
    want = Counter(tuple(r) for r in decode.birth_years(changes).collect())
    assert got == want


def test_late_profile_and_restart(spark, run_dir):
    changes, events = f"{run_dir}/changes", f"{run_dir}/events"
    out, ck = f"{run_dir}/out", f"{run_dir}/ck"
    publish(records_df(spark, [record(risk("a@x.com", 5.0), 0, topic="risk-scores")]), events)
    publish(records_df(spark, [record(envelope([profile("B", "b@x.com")]), 0)]), changes)
    jobs.await_done(jobs.risk_feed_stream(spark, changes, events, out, ck, NOW), 600)
    assert spark.read.parquet(out).count() == 0          # the score waits for its profile
    publish(records_df(spark, [record(envelope([profile("A", "a@x.com")]), 1)]), changes)
    publish(records_df(spark, [record(risk("b@x.com", 1.5), 1, topic="risk-scores")]), events)
    jobs.await_done(jobs.risk_feed_stream(spark, changes, events, out, ck, NOW), 600)
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == ['{"customer":"a@x.com","score":"5.0","email":"a@x.com","birthYear":"1950"}',
                   '{"customer":"b@x.com","score":"1.5","email":"b@x.com","birthYear":"1950"}']
    jobs.await_done(jobs.risk_feed_stream(spark, changes, events, out, ck, NOW), 600)
    assert spark.read.parquet(out).count() == 2          # a rerun repeats nothing


def test_sorted_set_stream_out_of_order(spark, run_dir):
    rows = [record(envelope(["m1"], set_key="S", score=float(i)), i, minutes=i)
            for i in range(6)]
    rows.append(record(envelope(["m2"], set_key="S", score=9.0), 99, minutes=-5))
    topic, table = f"{run_dir}/topic", f"{run_dir}/table"
    for batch in ([rows[5], rows[6]], rows[0:3], rows[3:5]):          # newest first
        publish(records_df(spark, batch), topic)
        q = jobs.sorted_sets_stream(spark, topic, table, f"{run_dir}/ck", NOW)
        jobs.await_done(q, 600)
    got = {(r.set_key, r.member): r.score for r in read_latest(spark, table).collect()}
    assert got == {("S", "m1"): 5.0, ("S", "m2"): 9.0}


def test_profile_upsert_stream_keeps_newest(spark, run_dir):
    topic, table = f"{run_dir}/topic", f"{run_dir}/table"
    newer = record(envelope([profile("A", "a@x.com", phone="2")]), 5, minutes=60)
    older = record(envelope([profile("A", "a@x.com", phone="1")]), 1, minutes=0)
    for batch in ([newer], [older]):
        publish(records_df(spark, batch), topic)
        q = jobs.profiles_upsert_stream(spark, topic, table, f"{run_dir}/ck", NOW)
        jobs.await_done(q, 600)
    rows = read_latest(spark, table).collect()
    assert [(r.email, r.phone) for r in rows] == [("a@x.com", "2")]


def test_replay_without_the_checkpoint_keeps_newest(spark, run_dir):
    topic, table, checkpoint = f"{run_dir}/topic", f"{run_dir}/table", f"{run_dir}/ck"
    for phone, offset in (("1", 1), ("2", 5)):
        publish(records_df(spark, [record(envelope([profile("A", "a@x.com", phone=phone)]),
                                          offset, minutes=offset)]), topic)
        jobs.await_done(jobs.profiles_upsert_stream(spark, topic, table, checkpoint, NOW), 600)
    # The query starts over, with no checkpoint at its path.
    os.rename(checkpoint, f"{run_dir}/put-aside")
    jobs.await_done(jobs.profiles_upsert_stream(spark, topic, table, checkpoint, NOW),
                    600)
    assert [r.phone for r in read_latest(spark, table).collect()] == ["2"]


def test_bounded_stream_equals_batch_rule(spark, run_dir):
    # Scores 2 days before, 1 day minus a minute before, 30 and 31 days after the profile.
    changes = [record(envelope([profile("A", "a@x.com")]), 0, minutes=0)]
    scores = [record(risk("a@x.com", float(i)), i, minutes=m, topic="risk-scores")
              for i, m in enumerate([-60 * 24 * 2, -60 * 24 + 1, 60 * 24 * 30, 60 * 24 * 31])]
    ch, ev = f"{run_dir}/ch", f"{run_dir}/ev"
    publish(records_df(spark, changes), ch)
    publish(records_df(spark, scores), ev)
    q = jobs.bounded_feed_stream(spark, ch, ev, f"{run_dir}/out", f"{run_dir}/ck", trigger=NOW)
    jobs.await_done(q, 600)
    got = sorted(r.score for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert got == ["1.0", "2.0"]


def test_watermarked_streams_equal_batch(spark, odd_dir):
    from streamenrich.operators import assessments, risk as risk_ops
    from streamenrich.operators.landing import land_risk
    from streamenrich.plans import streams

    taps = read_table(spark, odd_dir, "step_taps")
    counted = taps.where(F.col("received_at") <= F.col("step_time") + F.expr("INTERVAL 24 HOURS"))
    got = Counter(tuple(r) for r in streams.completed_assessments_stream(spark, odd_dir).collect())
    assert got == Counter(tuple(r) for r in assessments.completed_assessments(counted).collect())

    def norm(rows):
        return Counter(tuple(0.0 if v == 0 else v for v in r) for r in rows)

    hourly = streams.risk_scores_hourly(spark, odd_dir).collect()
    landed = land_risk(read_table(spark, odd_dir, "risk_events"))[0]
    assert norm(hourly) == norm(risk_ops.hourly_scores(landed).collect())


def test_long_pause_within_a_test(spark, run_dir):
    taps, out, ck = f"{run_dir}/taps", f"{run_dir}/out", f"{run_dir}/ck"
    day = 24 * 60
    before = [(i, 1, None if i == 0 else "a@x", i, 0) for i in range(15)]
    after = [(i, 1, "a@x", i + 30 * 60, 0) for i in range(15, 31)]
    late = [(100, 1, "a@x", 14.5, day - 20)]                # tapped before the pause, still counts
    other = [(200 + i, 2, "b@x", 5 * day + i, 0) for i in range(30)]
    seen = []
    for rows in (before, late, after + after[:2], other, [(300, 1, "a@x", 9 * day, 0)]):
        taps_df(spark, rows).coalesce(1).write.mode("append").parquet(taps)
        jobs.await_done(jobs.completed_tests_stream(spark, taps, out, ck, trigger=NOW), 600)
        seen.append(spark.read.parquet(out).count())
    assert seen == [0, 0, 0, 1, 2]
    got = {r.test_id: (r.customer, r.duration_ms) for r in spark.read.parquet(out).collect()}
    assert got == {1: ("a@x", (28 + 30 * 60) * 60_000), 2: ("b@x", 29 * 60_000)}


def test_a_test_put_aside_comes_back_once(spark, run_dir):
    taps, out, ck = f"{run_dir}/taps", f"{run_dir}/out", f"{run_dir}/ck"
    day = 24 * 60
    portions = [[(i, 1, "a@x", i, 0) for i in range(29)],
                [(100, 2, "b@x", 4 * day, 0)],                  # by now the first test is put aside
                [(29, 1, "a@x", 6 * day, 0)],                   # its last step
                [(101, 2, "b@x", 7 * day + 12, 0)],             # now it is final
                [(30, 1, "a@x", 6 * day + 5, day - 1)],         # a step too many, a day late
                [(102, 2, "b@x", 20 * day, 0)]]
    seen, aside = [], []
    for rows in portions:
        taps_df(spark, rows).coalesce(1).write.mode("append").parquet(taps)
        jobs.await_done(jobs.completed_tests_stream(spark, taps, out, ck, trigger=NOW), 600)
        seen.append([(r.test_id, r.duration_ms) for r in spark.read.parquet(out).collect()])
        aside.append(spark.read.parquet(f"{ck}/open-tests/aside/*").count())
    assert seen == [[], [], [], *[[(1, 6 * day * 60_000)]] * 3]
    assert aside[:3] == [0, 29, 29]


def test_hour_after_a_future_risk_date(spark, run_dir):
    events, out, ck = f"{run_dir}/events", f"{run_dir}/out", f"{run_dir}/ck"
    # Minutes after 2026-03-01 of publication, and the risk date.
    portions = [[(0, "2026-03-04T00:00:00Z"), (1, "2026-03-01T00:01:00Z")],
                [(90, "2026-03-01T01:30:00Z"), (95, "2026-03-01T00:30:00Z")],
                [(9 * 1440, "2026-03-10T00:00:00Z")]]
    offset = 0
    for rows in portions:
        publish(records_df(spark, [record(risk("a@x", 2.0, when), offset + i, minutes,
                                          topic="risk-scores")
                                   for i, (minutes, when) in enumerate(rows)]), events)
        offset += len(rows)
        jobs.await_done(jobs.hourly_scores_stream(spark, events, out, ck, trigger=NOW), 600)
    got = sorted((r.window_start.isoformat(), r.scores) for r in spark.read.parquet(out).collect())
    assert got == [("2026-03-01T00:00:00", 2), ("2026-03-01T01:00:00", 1),
                   ("2026-03-04T00:00:00", 1)]


def test_upsert_and_bounded_streams_equal_batch(spark, odd_dir):
    from streamenrich.plans import enrichment, profiles, streams

    up = streams.customer_profile_upsert_stream(spark, odd_dir)
    assert Counter(map(tuple, up.collect())) == Counter(
        map(tuple, profiles.customer_profile_upsert(spark, odd_dir).select(*up.columns).collect()))
    bounded = streams.bounded_state_enrichment_stream(spark, odd_dir)
    assert Counter(map(tuple, bounded.collect())) == Counter(
        map(tuple, enrichment.bounded_state_enrichment(spark, odd_dir).collect()))


def test_latest_values_grow_by_changes(spark, run_dir):
    from streamenrich.sources.files import names_in
    from streamenrich.streaming.tables import latest_writer

    table, want = f"{run_dir}/table", {}
    add = latest_writer(spark, table, ["k"], "t", f"{run_dir}/ck")
    for epoch in range(12):
        if epoch == 7:
            add = latest_writer(spark, table, ["k"], "t", f"{run_dir}/ck")    # the job starts again
        # One key changes each time; every third change arrives late.
        rows = [(f"k{i}", i, -1) for i in range(500)] if epoch == 0 else [
            (f"k{epoch % 4}", 1000 + epoch, epoch - 5 * (epoch % 3 == 0))]
        before = set(names_in(spark, table))
        for _ in range(1 + epoch % 2):                                       # some are repeated
            add(spark.createDataFrame(rows, "k string, v int, t int").coalesce(1), epoch)
        new = sorted(set(names_in(spark, table)) - before)
        written = sum(spark.read.parquet(f"{table}/{n}").count() for n in new if n.startswith("changes"))
        assert written == len(rows)
        for k, v, t in rows:
            want[k] = max(want.get(k, (t, v)), (t, v))
        assert {r.k: r.v for r in read_latest(spark, table).collect()} == {k: v for k, (_, v) in want.items()}
    assert any(n.startswith("whole") for n in names_in(spark, table))


def test_rate_limited_replay_gives_the_same_rows(spark, odd_dir, run_dir):
    changes = read_table(spark, odd_dir, "change_feed")
    topic = f"{run_dir}/topic"
    for part in _portions(changes, 4):
        publish(part, topic)
    q = jobs.birth_years_stream(spark, topic, f"{run_dir}/out", f"{run_dir}/ck", NOW,
                                max_per_trigger=1)
    jobs.await_done(q, 600)
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 4
    got = Counter(tuple(r) for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert got == Counter(tuple(r) for r in decode.birth_years(changes).collect())
