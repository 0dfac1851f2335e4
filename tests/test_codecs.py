"""Scalar codecs: number text, strict base64, UTF-8 and UTC time handling."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamenrich.functions import codecs as C
from streamenrich.operators.encode import encode_changes, encode_risk_events
from streamenrich.operators import decode, landing
from tests.builders import record, records_df


def _one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first().x


def test_number_text(spark):
    cases = {"1.777131940237E12": "1777131940237.0", "1.0E-4": "0.0001", "7": "7",
             "-1.5E7": "-15000000.0", "2.5E-5": "0.000025", "3.5": "3.5"}
    for given, want in cases.items():
        assert _one(spark, C.json_number_text(F.lit(given))) == want


def test_base64_and_utf8(spark):
    assert _one(spark, C.decode_base64_text(F.lit("Q3VzdG9tZXI="))) == "Customer"
    for bad in ("YQ=", "a", "/w==", "Y Q=="):
        assert _one(spark, C.decode_base64_text(F.lit(bad))) is None
    long = "x" * 200
    assert "\n" not in _one(spark, C.encode_base64_text(F.lit(long)))


def test_utc_handling_under_other_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = C.iso_utc_timestamp(F.lit("2026-03-01T23:30:00.250Z"))
        assert _one(spark, C.utc_date(ts)) == dt.date(2026, 3, 1)
        assert _one(spark, C.utc_iso_millis(ts)) == "2026-03-01T23:30:00.250Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_encoders_invert_decoders(spark):
    writes = spark.createDataFrame([("Customer", '{"email":"é@x"}', 0.0), ("S", "m" * 90, 1.5e12)],
                                   "set_key string, member string, score double")
    env = encode_changes(writes).collect()
    assert env[0].value.startswith('{"key":"Q3VzdG9tZXI=","existType":"NONE","ch":false,'
                                   '"incr":false,"zSetEntries":[{"element":"')
    back = decode.decode_changes(records_df(spark, [record(r.value, i) for i, r in enumerate(env)]))
    assert sorted((r.set_key, r.member, r.score) for r in back.collect()) == sorted(
        tuple(r) for r in writes.collect())
    scores = spark.createDataFrame(
        [("a@x", 7.0, dt.datetime(2026, 3, 1, 10, 0, 0, 123456))],
        "customer string, score double, risk_date timestamp")
    rec = encode_risk_events(scores).first()
    assert rec.key == "a@x" and '"score":7.0' in rec.value and rec.value.endswith('.123Z"}')
    again = decode.risk_scores(records_df(spark, [record(rec.value, 0)])).first()
    assert tuple(again) == ("a@x", "7.0")


def test_strict_patterns_and_objects(spark):
    assert _one(spark, C.iso_utc_timestamp(F.lit("2026-03-08T02:30:00Z\n"))) is None
    df = spark.createDataFrame([("{'a': 'x'}",), ('{"a": "x"}',)], "t string")
    schema = T.StructType([T.StructField("a", T.StringType())])
    assert [r.a for r in C.parse_json_columns(df, "t", schema).collect()] == [None, "x"]


def test_utc_text_in_the_hour_that_a_session_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.timestamp_seconds(F.lit(1_772_937_000))
        assert _one(spark, C.utc_iso_millis(ts)) == "2026-03-08T02:30:00.000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_after_an_object_and_numbers_in_strings(spark):
    # Made-up records: an object followed by other text, a string that looks like a number.
    rows = [('{"customer":"a","score":"1.5E7"}',), ('{"customer":"a","score":1.5E7}',),
            ('{"customer":"a"} x',), ('{"customer":"a"},{"customer":"b"}',), (None,), ("",)]
    events = spark.createDataFrame(rows, "t string").select(F.col("t").cast("binary").alias("value"))
    got = [(r.customer, r.score) for r in decode.parse_risk_events(events, ()).collect()]
    assert got == [("a", "1.5E7"), ("a", "15000000.0"), *[(None, None)] * 4]
    good = spark.createDataFrame(rows, "t string").select(C.is_json_object(F.col("t"))).collect()
    assert [r[0] for r in good] == [True, True, False, False, False, False]


def test_no_text_after_an_object_passes(spark):
    # Made-up tails that close the object's surroundings early, or add to them.
    tails = ["] junk", "]", "}", "} junk", "]]", "}]", ',"end":1', ',{"a":"y"}', ',{"a":"y"}] junk', ",",
             ',{"__end_of_text__":true}] junk', ',"v":{"a":"y"}} junk', " x", ":1", '"']
    whole = ['{"a":"x"}', ' {"a":"x"} ', '\n{"a":"x","b":[{"c":"}]"}]}\t', '{"a":"x","b":"__end_of_text__"}']
    df = spark.createDataFrame([(t,) for t in whole + ['{"a":"x"}' + t for t in tails]], "t string")
    schema = T.StructType([T.StructField("a", T.StringType())])
    got = [tuple(r) for r in C.parse_json_columns(
        df.withColumn("good", C.is_json_object("t")), "t", schema, ["good"]).collect()]
    assert got == [(True, "x")] * len(whole) + [(False, None)] * len(tails)


def test_strings_that_look_like_numbers_stay_as_they_are(spark):
    # A made-up envelope with the same number as text and as a number.
    text = ('{"ch":"1.5E7","expiredValue":"2.5E-4","zSetEntries":[{"element":"a","score":"1.5E7"},'
            '{"element":"b","score":1.5E7},{"element":"c","score":"x"},{"element":"d"},null]}')
    row = decode.parse_envelopes(records_df(spark, [record(text, 0)])).first()
    assert (row.ch, row.expiredValue) == ("1.5E7", "2.5E-4")
    assert [e and e.score for e in row.zSetEntries] == ["1.5E7", "15000000.0", "x", None, None]
    landed = landing.land_changes(records_df(spark, [record(text, 0)]))[0].first()
    assert landed.expired_value == "2.5E-4"
