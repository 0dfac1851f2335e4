"""Golden wire format, ANSI-mode independence and encode/decode round trips."""

import string
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamenrich.operators import decode
from streamenrich.operators.encode import encode_changes
from tests.builders import envelope, profile, record, records_df
from tests.test_decode import GOLDEN_ENVELOPE, GOLDEN_PROFILE


def test_encoder_reproduces_golden_envelope(spark):
    writes = spark.createDataFrame([("Customer", GOLDEN_PROFILE, 0.0)],
                                   "set_key string, member string, score double")
    row = encode_changes(writes).first()
    assert row.key == "Customer" and row.value == GOLDEN_ENVELOPE


def test_decoders_do_not_depend_on_ansi_mode(spark):
    # Made-up records for the test, some deliberately corrupted.
    rows = [record(envelope([]), 0), record(envelope(["a"], raw_elements=True), 1),
            record(envelope([profile("A", "a@x.com")]), 2), record("nope", 3),
            record(b"\xff", 4), record(envelope([profile("B", "b@x.com", score_text="x")]), 5)]
    events = [record('{"customer":"a@x.com","score":"x"}', 0),
              record(b"\xfe", 1)]
    results = []
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            changes = records_df(spark, rows)
            results.append((
                Counter(tuple(r) for r in decode.birth_years(changes).collect()),
                Counter(tuple(r) for r in decode.decode_changes(changes).collect()),
                Counter(tuple(r) for r in decode.risk_scores(records_df(spark, events)).collect())))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert results[0] == results[1]
    assert results[0][0] == Counter({("a@x.com", "1950"): 1, ("b@x.com", "1950"): 1})


_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=40)
_writes = st.lists(st.tuples(_text, _text, st.floats(allow_nan=False, allow_infinity=False,
                                                     width=64)), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(writes=_writes)
def test_decode_inverts_encode(spark, writes):
    df = spark.createDataFrame(writes, "set_key string, member string, score double")
    envelopes = encode_changes(df).collect()
    back = decode.decode_changes(records_df(spark, [record(r.value, i)
                                                    for i, r in enumerate(envelopes)]))
    got = Counter((r.set_key, r.member, r.score) for r in back.collect())
    assert got == Counter(writes)
    assert all(r.pos == 0 for r in back.collect())
