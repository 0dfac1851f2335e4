"""Plan properties of the batch jobs: everything stays in the JVM and scans are pruned."""

import inspect
import re

import pytest

from streamenrich.plans import (
    assessments,
    decoding,
    encoding,
    enrichment,
    profiles,
    risk,
    sorted_sets,
)

MODULES = (assessments, decoding, encoding, enrichment, profiles, risk, sorted_sets)
JOBS = sorted({(m.__name__.rsplit(".", 1)[1], name): fn for m in MODULES
               for name, fn in inspect.getmembers(m, inspect.isfunction)
               if fn.__module__ == m.__name__ and not name.startswith("_")
               and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}.items())


@pytest.mark.parametrize("job", [fn for _, fn in JOBS], ids=[f"{m}.{n}" for (m, n), _ in JOBS])
def test_no_python_evaluation(spark, odd_dir, job):
    plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", plan)


@pytest.mark.parametrize("job, table, columns", [
    (decoding.customer_birth_years, "change_feed", "value:binary"),
    (decoding.customer_risk_scores, "risk_events", "value:binary"),
    (assessments.completed_assessments, "step_taps",
     "tap_id:bigint,test_id:bigint,customer:string,step_time:timestamp"),
    (assessments.late_taps, "step_taps", "tap_id:bigint,step_time:timestamp,received_at:timestamp"),
])
def test_scans_read_only_needed_columns(spark, odd_dir, job, table, columns):
    plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(rf"{table}\.parquet\].*?ReadSchema: struct<([^>]*)>", plan)
    assert scans and all(s == columns for s in scans), scans


def test_flagship_parses_each_json_layer_once(spark, odd_dir):
    plan = decoding.enrich_scores(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 3        # envelope, profile, risk event
