"""The research extract equals a plain version over the same tables and reveals no identity."""

from collections import defaultdict

import pytest

from streamenrich.operators.research import year_groups
from streamenrich.plans import assessments, profiles, risk


def test_years_fill_groups():
    assert year_groups({1950: 4, 1940: 7, 1941: 3, 1960: 12, 1970: 2}) == [
        (1940, 1940, 1941), (1941, 1940, 1941),
        (1950, 1950, 1970), (1960, 1950, 1970), (1970, 1950, 1970)]
    assert year_groups({1950: 9}) == []


def plain(email):
    return None if email is None else email.strip().lower()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    born, tests, scores = {}, defaultdict(list), defaultdict(list)
    for r in sorted(profiles.complete_profiles_with_time(spark, data_dir).collect(),
                    key=lambda r: (r.timestamp, r.partition, r.offset)):
        born[plain(r.email)] = r.birthDay
    for r in assessments.completed_assessments(spark, data_dir).collect():
        tests[plain(r.customer)].append((r.finished_at, r.test_id, r.duration_ms))
    for r in risk.landed_risk(spark, data_dir).collect():
        scores[plain(r.customer)].append((r.risk_date, r.partition, r.offset, r.score))
    years = {p: int(b[:4]) for p, b in born.items() if p in tests and b[:4].isascii() and b[:4].isdigit() and b[4:5] == "-"}
    groups = {y: g for y, *g in year_groups({y: list(years.values()).count(y) for y in years.values()})}
    want = defaultdict(list)
    for p, year in years.items():
        done = sorted(tests[p])
        for i, (end, _, took) in enumerate(done) if year in groups else ():
            found = [s for s in scores[p] if s[0] >= end and (i + 1 == len(done) or s[0] < done[i + 1][0])]
            want[p].append((*groups[year], i + 1, (end - done[0][0]).days, took, min(found)[3] if found else None))
    got = defaultdict(list)
    rows = profiles.research_extract(spark, data_dir, secret="made up for this test").collect()
    for r in sorted(rows, key=lambda r: (r.person, r.test_no)):
        got[r.person].append(tuple(r)[1:])
    assert sorted(map(repr, got.values())) == sorted(map(repr, want.values()))
    assert {r.person for r in profiles.research_extract(spark, data_dir, secret="another").collect()}.isdisjoint(got)
