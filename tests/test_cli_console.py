"""The console sink prints micro-batches; the command line runs jobs with arguments."""

import os
import subprocess
import sys

import pytest

from streamenrich import cli
from streamenrich.sources import publish
from streamenrich.streaming.console import print_batch
from tests.builders import envelope, profile, record, records_df

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_console_job_prints_each_batch(spark, run_dir):
    long_email = "a.very.long.email.address@example.com"
    for members in ([profile("A", long_email)], ["no profile"]):
        publish(records_df(spark, [record(envelope(members), 0)]).coalesce(1), f"{run_dir}/topic")
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    seen = []
    for _ in range(2):                               # without a checkpoint, a job starts over
        done = subprocess.run(
            [sys.executable, "-m", "streamenrich.cli", "birth-years", "--changes",
             f"{run_dir}/topic", "--once", "--max-per-trigger", "1"],
            capture_output=True, text=True, env=env, timeout=600, check=True)
        seen.append(done.stdout)
    assert seen[0] == seen[1] and "Batch: 0" in seen[0]
    assert long_email[:17] + "..." in seen[0]       # cells are cut at 20 characters
    assert "Batch: 1" in seen[0] and seen[0].count("| birthYear |") == 2      # also without a row


def test_a_printed_batch_says_when_there_are_more(spark, capsys):
    rows = spark.range(21).selectExpr("'é' AS a", "CAST(NULL AS STRING) AS `b.c`")
    print_batch(rows, 3)
    shown = capsys.readouterr().out.splitlines()
    assert shown[:5] == ["Batch: 3", "+---+------+", "| a | b.c  |", "+---+------+", "| é | NULL |"]
    assert len(shown) == 27 and shown[-2] == "only showing the first 20 rows"
    print_batch(rows.limit(20), 4)
    assert "only showing" not in capsys.readouterr().out


def test_outputs_need_a_checkpoint():
    with pytest.raises(SystemExit):
        cli.main(["birth-years", "--changes", "x", "--output", "y"])


def test_cli_batch_job_writes_parquet(spark, odd_dir, run_dir):
    cli.main(["batch", "late_taps", "--data-dir", odd_dir, "--output", f"{run_dir}/late"])
    assert spark.read.parquet(f"{run_dir}/late").count() > 0


def test_cli_risk_feed_over_file_topics(spark, odd_dir, run_dir):
    from collections import Counter

    from streamenrich.plans import decoding

    cli.main(["risk-feed", "--changes", f"{odd_dir}/change_feed.parquet",
              "--events", f"{odd_dir}/risk_events.parquet", "--output", f"{run_dir}/out",
              "--checkpoint", f"{run_dir}/ck", "--once", "--split-heavy", "50",
              "--max-per-trigger", "1"])
    got = Counter(tuple(r) for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert got == Counter(tuple(r) for r in decoding.enriched_risk_feed(spark, odd_dir).collect())


def test_cli_answers_sql_text(spark, odd_dir, run_dir):
    cli.main(["sql", "SELECT Customer, count(*) AS n FROM customerrisk GROUP BY customer",
              "--changes", f"{odd_dir}/change_feed.parquet", "--events", f"{odd_dir}/risk_events.parquet",
              "--output", f"{run_dir}/out", "--checkpoint", f"{run_dir}/ck", "--once", "--complete"])
    from streamenrich.streaming.sql import latest_answer
    from streamenrich.plans import decoding

    want = decoding.parse_risk_events(spark, odd_dir).groupBy("customer").count()
    assert set(map(tuple, latest_answer(spark, f"{run_dir}/out").collect())) == set(map(tuple, want.collect()))
