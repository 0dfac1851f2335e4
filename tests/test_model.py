"""The learned score model: held-out accuracy and the format of computed scores."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from streamenrich.plans import enrichment, model
from streamenrich.plans.assessments import score_to_assessment


def test_held_out_error_is_at_most_half_the_mean_baseline(spark, odd_dir):
    predicted = model.risk_score_model(spark, odd_dir).collect()
    labelled = score_to_assessment(spark, odd_dir).where(F.col("test_id").isNotNull())
    cut = F.lit(model.HOLD_OUT_FROM).cast("timestamp")
    train_mean = labelled.where(F.col("risk_date") < cut).agg(F.avg("score")).first()[0]
    assert predicted
    mae = sum(abs(r.predicted - r.score) for r in predicted) / len(predicted)
    baseline = sum(abs(r.score - train_mean) for r in predicted) / len(predicted)
    assert mae <= baseline / 2


def test_computed_scores_are_published_format(spark, odd_dir):
    rows = model.compute_risk_scores(spark, odd_dir, bounds=(-19.0, 43.0)).collect()
    assert rows and all(-19 <= r.score <= 43 and (r.score * 2).is_integer() for r in rows)
    assert all(r.assessment_no >= 4 for r in rows)
    assert len({r.test_id for r in rows}) == len(rows)


def test_computed_scores_are_close_to_published_ones(spark, odd_dir):
    computed = {r.test_id: r.score for r in model.compute_risk_scores(spark, odd_dir).collect()}
    assert all((score * 2).is_integer() for score in computed.values())
    published = [(r.test_id, r.score) for r in score_to_assessment(spark, odd_dir).collect()
                 if r.test_id is not None]
    mean = sum(score for _, score in published) / len(published)
    error = sum(abs(score - computed[test]) for test, score in published)
    assert error <= sum(abs(score - mean) for _, score in published) / 2


def test_quantiles_lie_within_rank_bounds(spark, odd_dir):
    typed = enrichment.typed_enriched_scores(spark, odd_dir).where(
        F.col("score").isNotNull() & F.col("birth_year").isNotNull()).collect()
    by_decade = defaultdict(list)
    for r in typed:
        by_decade[r.birth_year - r.birth_year % 10].append(r.score)
    for r in enrichment.approx_score_quantiles_by_decade(spark, odd_dir).collect():
        scores = sorted(by_decade[r.decade])
        assert r.records == len(scores)
        slack = max(1, 0.01 * len(scores))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(scores))
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _typed_score(text):
    import re

    if text is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*",
                                        text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def _typed_date(text):
    import datetime as dt
    import re

    m = text and re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?Z", text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(2) or ".0")[1:7].ljust(6, "0"))
    return base.replace(microsecond=micros)


def test_typed_scores_match_row_oracle(spark, odd_dir):
    from tests import brute

    years = brute.birth_years(brute.rows(f"{odd_dir}/change_feed.parquet"))
    want = Counter()
    for r in brute.rows(f"{odd_dir}/risk_events.parquet"):
        customer, score, date = brute.risk_fields(r["value"])
        for (email, year), n in years.items():
            if email == customer:
                typed_year = int(year) if year.isascii() and year.isdigit() and len(year) <= 4 \
                    else None
                want[(customer, _typed_score(score), email, typed_year, _typed_date(date))] += n
    got = Counter(tuple(r) for r in enrichment.typed_enriched_scores(spark, odd_dir).collect())
    assert got == want
