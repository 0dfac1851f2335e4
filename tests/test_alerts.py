"""Alerts about risen scores: the same for any portions of the topic, each sent once."""

from streamenrich.plans.streams import risk_alerts
from streamenrich.sources import read_table
from streamenrich.streaming import jobs
from streamenrich.streaming.alerts import ALERTS
from streamenrich.operators.assessments import unlike_the_others


def test_portions_change_nothing(spark, data_root, run_dir):
    data_dir = f"{data_root}/odd"
    want = {tuple(r) for r in risk_alerts(spark, data_dir).select("customer", "risk_date", "score", "rise").collect()}
    landed = read_table(spark, data_dir, "risk_events")
    events = sorted(landed.collect(), key=lambda r: r.timestamp)
    size = len(events) // 3 + 1
    for i in range(3):
        spark.createDataFrame(events[i * size:(i + 1) * size], landed.schema).coalesce(1).write.mode("append").parquet(f"{run_dir}/topic")
        # A new query on the old checkpoint, as after a restart.
        jobs.await_done(jobs.risk_alerts_stream(spark, f"{run_dir}/topic", f"{run_dir}/out", f"{run_dir}/checkpoint",
                                                trigger={"availableNow": True}))
    sent = [tuple(r) for r in spark.read.schema(ALERTS).parquet(f"{run_dir}/out")
            .select("customer", "risk_date", "score", "rise").collect()]
    assert len(sent) == len(set(sent)) and len(sent) > 10
    # The stream still holds the last day's scores.
    last = events[-1].timestamp.timestamp() - 86_400
    assert set(sent) == {r for r in want if r[1].timestamp() < last}


def test_a_strange_pace_is_suspicious(spark):
    rows = [(1, "a", 1.0), (2, "a", 1.1), (3, "a", 2.5), (4, "a", 0.9), (5, "b", 1.0), (6, "b", 3.0), (7, None, 1.0)]
    found = {r.test_id: r.suspicion for r in unlike_the_others(
        spark.createDataFrame(rows, "test_id long, customer string, mean_gap_s double")).collect()}
    assert set(found) == {1, 2, 3, 4} and max(found, key=found.get) == 3
