"""Decoders against golden vectors, hand-built edge cases and a row-by-row oracle."""

from collections import Counter

from pyspark.sql import functions as F

from streamenrich.operators import decode
from streamenrich.plans import decoding, enrichment
from streamenrich.sources import read_table
from tests import brute
from tests.builders import b64, envelope, profile, record, records_df, risk

GOLDEN_PROFILE = ('{"customerName":"Sam Test","email":"sam.test@test.com",'
                  '"phone":"8015551212","birthDay":"2001-01-03"}')
GOLDEN_B64 = ("eyJjdXN0b21lck5hbWUiOiJTYW0gVGVzdCIsImVtYWlsIjoic2FtLnRlc3RAdGVzdC5jb20iLCJwaG9u"
              "ZSI6IjgwMTU1NTEyMTIiLCJiaXJ0aERheSI6IjIwMDEtMDEtMDMifQ==")
GOLDEN_ENVELOPE = ('{"key":"Q3VzdG9tZXI=","existType":"NONE","ch":false,"incr":false,'
                   '"zSetEntries":[{"element":"' + GOLDEN_B64 + '","score":0.0}],'
                   '"zsetEntries":[{"element":"' + GOLDEN_B64 + '","score":0.0}]}')


def test_golden_envelope_decodes(spark):
    assert len(GOLDEN_B64) == 136 and b64(GOLDEN_PROFILE) == GOLDEN_B64
    df = records_df(spark, [record(GOLDEN_ENVELOPE, 0)])
    assert [tuple(r) for r in decode.birth_years(df).collect()] == [("sam.test@test.com", "2001")]


def test_edge_cases_of_profile_decoding(spark):
    # Made-up records for the test, several deliberately malformed or corrupted.
    two = envelope([profile("A", "a@x.com"), profile("B", "b@x.com")])
    rows = [
        record(envelope(["test2"]), 1),                                    # not a profile
        record(envelope([]), 2),                                           # no entries
        record(envelope([profile("C", "c@x.com")], spelling="zsetEntries"), 3),
        record(two, 4),                                                    # first entry only
        record(envelope([profile("D", "d@x.com")]).replace('"score"', '"Score"')
               .replace('"ch"', '"Ch"'), 5),
        record(envelope([profile("E", "e@x.com")], set_key="Other"), 6),  # any set counts
        record(envelope([profile("F", None)]), 7),
        record(envelope([profile("G", "g@x.com", birth_day=None)]), 8),
        record(envelope([profile("H", "h@x.com", birth_day="")]), 9),
        record(envelope([profile("I", "i@x.com", birth_day="02/03/1950")]), 10),
        record(envelope(["a", "YQ=", "/w=="], raw_elements=True), 11),
        record(envelope(["YQ="], raw_elements=True), 12),
        record(envelope(["/w=="], raw_elements=True), 13),
        record("{not json", 14), record("", 15), record(None, 16),
        record(b"\xff\xfe{", 17),
    ]
    got = Counter(tuple(r) for r in decode.birth_years(records_df(spark, rows)).collect())
    assert got == Counter({("a@x.com", "1950"): 1, ("d@x.com", "1950"): 1,
                           ("e@x.com", "1950"): 1, ("h@x.com", ""): 1,
                           ("i@x.com", "02/03/1950"): 1})
    entries = decode.decode_changes(records_df(spark, [record(two, 4)])).collect()
    assert [(r.pos, r.member[:18]) for r in entries] == [(0, '{"customerName":"A'),
                                                         (1, '{"customerName":"B')]
    parsed = decode.parse_envelopes(records_df(spark, rows[4:5])).first()
    assert parsed.ch is None and parsed.zSetEntries[0].score is None


def test_risk_score_text_and_malformed(spark):
    # Made-up risk records for the test; the last ones are deliberately truncated or corrupted.
    rows = [record(r, i, topic="risk-scores") for i, r in enumerate([
        '{"customer":"x@y","score":7,"riskDate":"2026-03-02T10:00:00Z"}',
        '{"customer":"x@y","score":7.0}', '{"customer":"x@y","score":3.50}',
        '{"customer":"x@y","score":"28.5"}', '{"customer":"x@y","score":-0.5}',
        '{"customer":"x@y","score":null}', '{"customer":"x@y"}',
        '{"customer":"x@y","score":1777131940237.0}', '{"custo', '', '[1,2]'])]
    rows.append(record(b'{"customer":"\xff","score":1}', 99, topic="risk-scores"))
    got = [tuple(r) for r in decode.risk_scores(records_df(spark, rows)).collect()]
    assert got == [("x@y", "7"), ("x@y", "7.0"), ("x@y", "3.5"), ("x@y", "28.5"),
                   ("x@y", "-0.5"), ("x@y", None), ("x@y", None),
                   ("x@y", "1777131940237.0"), (None, None), (None, None), (None, None),
                   (None, None)]


def test_decoders_match_row_oracle(spark, odd_dir):
    changes = brute.rows(f"{odd_dir}/change_feed.parquet")
    events = brute.rows(f"{odd_dir}/risk_events.parquet")
    by = Counter(tuple(r) for r in decoding.customer_birth_years(spark, odd_dir).collect())
    assert by == brute.birth_years(changes)
    scores = Counter(tuple(r) for r in decoding.customer_risk_scores(spark, odd_dir).collect())
    assert scores == brute.risk_scores(events)
    pairs = Counter(tuple(r) for r in decoding.enrich_scores(spark, odd_dir).collect())
    assert pairs == brute.enrich(events, changes)
    entries = Counter(tuple(r[c] for c in ("partition", "offset", "set_key", "pos", "member",
                                           "score"))
                      for r in decoding.decode_change_feed(spark, odd_dir).collect())
    assert entries == brute.decoded_entries(changes)


def test_feed_records_as_text_replaces_invalid_utf8(spark):
    # Deliberately invalid UTF-8, made up for the test.
    df = records_df(spark, [record(b"ok\xffok\xe2\x82", 0, key=None)])
    row = decode.records_as_text(df).first()
    assert row.key is None and row.value == "ok�ok�"


def test_one_json_parse_per_layer(spark, odd_dir):
    plan = decoding.customer_birth_years(spark, odd_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("from_json") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    pushed = decoding.customer_birth_years(spark, odd_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in pushed


def test_envelopes_and_text_match_row_oracle(spark, odd_dir):
    changes = brute.rows(f"{odd_dir}/change_feed.parquet")
    want = Counter((r["partition"], r["offset"], *brute.envelope_fields(r["value"]))
                   for r in changes)
    got = Counter()
    for r in decoding.parse_change_envelopes(spark, odd_dir).collect():
        entries = None if r.zSetEntries is None else tuple(
            None if e is None else (e.element, e.score) for e in r.zSetEntries)
        got[(r.partition, r.offset, r.key, r.value, r.expiredType, r.expiredValue, r.existType,
             r.ch, r.incr, entries)] += 1
    assert got == want
    texts = Counter(tuple(r) for r in decoding.feed_records_as_text(spark, odd_dir).collect())
    events = brute.rows(f"{odd_dir}/risk_events.parquet")
    want_text = Counter((src, brute.lenient_text(r["key"]), brute.lenient_text(r["value"]))
                        for src, rows in (("change_feed", changes), ("risk_events", events))
                        for r in rows)
    assert texts == want_text


def test_sql_over_views_resolves_case_insensitively(spark, odd_dir):
    from streamenrich.plans import enrichment

    got = Counter(tuple(r) for r in enrichment.profile_sql_views(spark, odd_dir).collect())
    want = Counter((r.email, r.birthDay)
                   for r in decoding.complete_profiles(spark, odd_dir).collect())
    assert got == want
    upper = spark.sql("select EMAIL, BIRTHDAY from customerrecords where Email is not null "
                      "and BirthDay is not null")
    assert Counter(tuple(r) for r in upper.collect()) == want


def test_late_score_alerts_count_scores_before_the_first_profile(spark, odd_dir):
    import datetime as dt

    from streamenrich.plans import enrichment

    first = {}
    for r in decode.birth_years(read_table(spark, odd_dir, "change_feed"), ["timestamp"]).collect():
        first[r.email] = min(r.timestamp, first.get(r.email, r.timestamp))
    by_day = {}
    for r in decode.risk_scores(read_table(spark, odd_dir, "risk_events"), ["timestamp"]).collect():
        if r.customer in first and first[r.customer] - r.timestamp > dt.timedelta(days=1):
            day = r.timestamp.date()
            records, customers = by_day.get(day, (0, set()))
            by_day[day] = (records + 1, customers | {r.customer})
    got = {r.score_date: (r.records, r.customers)
           for r in enrichment.late_score_alerts(spark, odd_dir).collect()}
    assert got == {d: (n, len(c)) for d, (n, c) in by_day.items()}
    assert all(isinstance(d, dt.date) for d in got)


def test_texts_are_converted_before_pairs_are_made(spark, odd_dir):
    plan = enrichment.typed_enriched_scores(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and plan.index("RLIKE") > plan.rindex("Generate explode")
