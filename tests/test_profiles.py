"""Profile history, field changes, identity clusters and the latest-profile table."""

from collections import defaultdict

from streamenrich.operators import decode, profiles
from streamenrich.plans import profiles as P
from tests import brute
from tests.builders import envelope, profile, record, records_df


def test_history_and_changes(spark):
    rows = [record(envelope([profile("A", "a@x.com", phone="1")]), 0, minutes=0),
            record(envelope([profile("A", "a@x.com", phone="1")]), 1, minutes=1),   # same
            record(envelope([profile("A", "a@x.com", phone="2")]), 2, minutes=2),
            record(envelope([profile("A", "a@x.com", phone="2",
                                     birth_day="1951-01-02")]), 3, minutes=3),
            record(envelope([profile("A", "a@x.com", phone="2",
                                     birth_day="1951-01-02")]), 3, minutes=3)]      # copy
    changes = records_df(spark, rows)
    complete = decode.complete_profiles(decode.decode_profiles(
        changes, keep=("partition", "offset", "timestamp")))
    hist = sorted(profiles.history(complete).collect(), key=lambda r: r.version)
    assert [(r.version, r.phone, r.birth_day, r.is_current) for r in hist] == [
        (1, "1", "1950-01-02", False), (2, "2", "1950-01-02", False),
        (3, "2", "1951-01-02", True)]
    assert hist[0].valid_to == hist[1].valid_from
    changes_out = sorted((r.version, r.field, r.old_value, r.new_value)
                         for r in profiles.field_changes(profiles.history(complete)).collect())
    assert changes_out == [(2, "phone", "1", "2"), (3, "birth_day", "1950-01-02", "1951-01-02")]


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for n in g}


def test_identity_clusters_match_union_find(spark, odd_dir):
    changes = brute.rows(f"{odd_dir}/change_feed.parquet")
    decoded = [brute.profile_fields(r["value"]) for r in changes]
    nodes = {e for _, e, _, _ in decoded if e is not None}
    by_key = defaultdict(set)
    for _, e, phone, _ in decoded:
        if e is None:
            continue
        if phone:
            by_key[("p", phone)].add(e)
        by_key[("e", e.strip().lower())].add(e)
    edges = [(a, b) for group in by_key.values() for a in group for b in group if a < b]
    want = _components(edges, nodes)
    got = {r.email: (r.cluster_id, r.cluster_size)
           for r in P.profile_identity_clusters(spark, odd_dir).collect()}
    assert got == want


def test_long_chain_converges_to_its_least_email(spark):
    # Made-up emails: e000 - e001 share a phone, e001 - e002 share the next one, and so on.
    n = 40
    rows = [(f"e{i:03d}@x", f"p{i}") for i in range(n)] + \
           [(f"e{i + 1:03d}@x", f"p{i}") for i in range(n - 1)]
    df = spark.createDataFrame(rows, "email string, phone string")
    got = {r.email: (r.cluster_id, r.cluster_size)
           for r in profiles.identity_clusters(spark, df).collect()}
    assert got == {f"e{i:03d}@x": ("e000@x", n) for i in range(n)}


def test_person_records(spark, odd_dir):
    from streamenrich.plans import assessments, profiles as P, risk

    def name(email):
        return email.strip().lower()

    person = {r.email: r.cluster_id for r in P.profile_identity_clusters(spark, odd_dir).collect()}
    named = {name(e): c for e, c in person.items()}
    want = {c: [sum(v == c for v in person.values()), None, 0, 0, None] for c in person.values()}
    for r in P.complete_profiles_with_time(spark, odd_dir).collect():
        row, order = want[person[r.email]], (r.timestamp, r.partition, r.offset)
        if row[1] is None or order > row[1][0]:
            row[1] = (order, r.email, r.customerName, r.phone, r.birthDay.split("-")[0])
    for r in assessments.completed_assessments(spark, odd_dir).collect():
        if r.customer is not None and name(r.customer) in named:
            want[named[name(r.customer)]][2] += 1
    for r in risk.risk_score_trend(spark, odd_dir).collect():
        if name(r.customer) in named:
            row = want[named[name(r.customer)]]
            row[3], row[4] = row[3] + 1, max(row[4] or (r.risk_date, r.score), (r.risk_date, r.score))
    got = {r[0]: tuple(r)[1:] for r in P.person_records(spark, odd_dir).collect()}
    assert got == {c: (n, *(p[1:] if p else [None] * 4), done, scores, *((last[1], last[0]) if last else (None, None)))
                   for c, (n, p, done, scores, last) in want.items()}
    assert any(r[0] > 1 for r in got.values()) and any(r[5] and r[6] for r in got.values())
