"""Topics: published records with offsets, starting positions, broker options, SQL over live views."""

import json
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from streamenrich.plans import decoding, streams
from streamenrich.sources import ledger, offsets_at, publish, read_published, read_table, read_topic, write_topic
from streamenrich.streaming import jobs
from streamenrich.streaming.sql import latest_answer, sql_stream
from tests.builders import envelope, profile, record, records_df, risk

NOW = {"availableNow": True}


def offsets(records):
    found = defaultdict(list)
    for r in records.collect():
        found[r.partition].append(r.offset)
    return {p: sorted(o) for p, o in found.items()}


def assert_gapless(records):
    assert all(o == list(range(len(o))) for o in offsets(records).values())


def test_roundtrip_loses_and_alters_nothing(spark, odd_dir):
    back = streams.risk_feed_kafka_roundtrip(spark, odd_dir)
    rows = back.collect()
    assert all(r.key == r.customer == r.email and r.topic == "fall-risks" for r in rows)
    want = Counter(map(tuple, decoding.enrich_scores(spark, odd_dir).collect()))
    assert Counter((r.customer, r.score, r.email, r.birthYear) for r in rows) == want
    assert_gapless(back)
    places = defaultdict(set)
    for r in rows:
        places[r.key].add(r.partition)
    assert all(len(p) == 1 for p in places.values()) and len(set.union(*places.values())) > 1


def test_offsets_go_on_after_a_stop(spark, odd_dir, run_dir):
    changes, events = f"{odd_dir}/change_feed.parquet", f"{run_dir}/events"
    scores = read_table(spark, odd_dir, "risk_events")
    for k in range(3):
        publish(scores.where(F.col("offset") % 3 == k), events)
        q = jobs.risk_feed_stream(spark, changes, events, f"{run_dir}/out", f"{run_dir}/ck", NOW,
                                  partitions=3)
        jobs.await_done(q, 600)
        assert_gapless(read_published(spark, f"{run_dir}/out"))
    assert read_published(spark, f"{run_dir}/out").count() == decoding.enrich_scores(spark, odd_dir).count()


def test_a_repeated_batch_keeps_its_offsets(spark, run_dir, monkeypatch):
    topic, checkpoint = f"{run_dir}/topic", f"{run_dir}/ck"

    def batch(*keys):
        return spark.createDataFrame([(k, k) for k in keys], "key string, value string").repartition(3)

    publish_batch = ledger.publisher(spark, "t", topic, checkpoint, 2)
    publish_batch(batch("a", "b", "a", "c"), 0)
    move = ledger.move

    def stop(spark, source, target):
        if target.startswith(topic):
            raise OSError("stopped before the records are shown")
        move(spark, source, target)

    monkeypatch.setattr(ledger, "move", stop)
    with pytest.raises(OSError):
        publish_batch(batch("a", "d"), 1)
    monkeypatch.setattr(ledger, "move", move)
    assert read_published(spark, topic).count() == 4
    publish_batch = ledger.publisher(spark, "t", topic, checkpoint, 2)         # the job starts again
    publish_batch(batch("a", "d"), 1)
    publish_batch(batch("a", "d"), 1)
    publish_batch(batch(), 2)
    publish_batch(batch("a", None), 3)
    assert read_published(spark, topic).count() == 8
    assert_gapless(read_published(spark, topic))
    # Another job goes on after these records.
    ledger.publisher(spark, "t", topic, f"{run_dir}/other", 2)(batch("a", "b"), 0)
    assert read_published(spark, topic).count() == 10
    assert_gapless(read_published(spark, topic))


def test_published_topic_is_read_as_a_stream(spark, run_dir):
    topic = f"{run_dir}/topic"
    rows = [(risk("a@x", float(i)),) for i in range(5)]
    values = spark.createDataFrame(rows, "value string").selectExpr("'a@x' AS key", "value")
    show = ledger.publisher(spark, "risk-scores", topic, f"{run_dir}/p", 2)
    for epoch in range(2):
        show(values, epoch)
        jobs.await_done(jobs.risk_scores_stream(spark, topic, f"{run_dir}/out", f"{run_dir}/ck", NOW), 600)
        assert spark.read.parquet(f"{run_dir}/out").count() == 5 * (epoch + 1)


def test_starting_offsets_of_landed_records(spark, run_dir):
    rows = [record(risk("a@x", 1.0), o, minutes=m, partition=p, topic="risk-scores")
            for p, o, m in ((0, 0, 0), (0, 1, 50), (0, 2, 10), (1, 5, 1), (2, 0, 99))]
    publish(records_df(spark, rows), f"{run_dir}/topic")

    def read(start, stream=False):
        return read_topic(spark, "risk-scores", path=f"{run_dir}/topic", stream=stream, starting_offsets=start)

    start = offsets_at(read("earliest"), "risk-scores", "2026-03-01T00:30:00Z")
    assert json.loads(start) == {"risk-scores": {"0": 1, "1": 6, "2": 0}}
    assert offsets(read(start)) == {0: [1, 2], 2: [0]}
    assert offsets(read('{"risk-scores": {"0": -2, "1": 9}}')) == {0: [0, 1, 2], 2: [0]}
    q = read(start, stream=True).writeStream.option("checkpointLocation", f"{run_dir}/ck").trigger(
        availableNow=True).format("parquet").start(f"{run_dir}/out")
    jobs.await_done(q, 600)
    assert offsets(spark.read.parquet(f"{run_dir}/out")) == {0: [1, 2], 2: [0]}
    with pytest.raises(ValueError):
        read("latest")


def test_replay_from_before_all_records_gives_all(spark, odd_dir):
    got = streams.risk_feed_replay(spark, odd_dir, "2020-01-01T00:00:00Z")
    want = Counter(map(tuple, decoding.enrich_scores(spark, odd_dir).collect()))
    assert Counter(tuple(r)[2:] for r in got.collect()) == want


class Recorder:
    """Stands in for Spark's stream readers and writers and notes what they are told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def outputMode(self, mode):
        return self.option("mode", mode)

    def load(self):
        return self.told

    start = load


def test_broker_options():
    reader = Recorder()
    told = read_topic(SimpleNamespace(readStream=reader), "redis-server", "kafka", bootstrap_servers="b:9092",
                      max_per_trigger=1000)
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "b:9092", "subscribe": "redis-server",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000"}
    frame = SimpleNamespace(columns=["key", "value"],
                            selectExpr=lambda *_: SimpleNamespace(writeStream=Recorder()))
    assert write_topic(frame, "fall-risks", "/ck", "kafka", bootstrap_servers="b:9092") == {
        "format": "kafka", "kafka.bootstrap.servers": "b:9092", "topic": "fall-risks", "mode": "append",
        "checkpointLocation": "/ck"}


def test_sql_answer_for_any_split_into_portions(spark, run_dir):
    topics = {n: f"{run_dir}/{n}" for n in ("changes", "events")}
    portions = [("events", risk("a@x", 1.0)), ("changes", envelope([profile("A", "a@x", birth_day=None)])),
                ("changes", envelope([profile("A2", "a@x")])), ("events", risk("A@x", 2.0)),
                ("events", risk("a@x", 3.0))]
    publish(records_df(spark, [record("{}", 98)]), topics["changes"])
    for k, (name, value) in enumerate(portions):
        publish(records_df(spark, [record(value, k)]), topics[name])
        changes, events = (read_topic(spark, n, path=topics[n]) for n in ("changes", "events"))
        jobs.await_done(sql_stream(changes, events, streams.WHOM_TO_PHONE, f"{run_dir}/out", f"{run_dir}/ck", NOW), 600)
    got = sorted((r.score, r.customerName) for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert got == [("1.0", "A"), ("1.0", "A2"), ("3.0", "A"), ("3.0", "A2")]
    for k in range(2):
        changes, events = (read_topic(spark, n, path=topics[n]) for n in ("changes", "events"))
        text = "SELECT count(*) AS n FROM RedisSortedSet WHERE zSetEntries IS NOT NULL"
        jobs.await_done(sql_stream(changes, events, text, f"{run_dir}/n", f"{run_dir}/nck", NOW, complete=True), 600)
        assert latest_answer(spark, f"{run_dir}/n").first().n == 2 + k
        publish(records_df(spark, [record(envelope(["m"]), 99)]), topics["changes"])


def test_sql_pairs_of_a_busy_customer_are_joined_by_several_tasks(spark, run_dir):
    topics = {n: f"{run_dir}/{n}" for n in ("changes", "events")}
    publish(records_df(spark, [record(envelope([profile(n, "a@x")]), k) for k, n in enumerate("AB")]), topics["changes"])
    publish(records_df(spark, [record(risk("a@x", float(k)), k) for k in range(60)]), topics["events"])
    changes, events = (read_topic(spark, n, path=topics[n]) for n in ("changes", "events"))
    jobs.await_done(sql_stream(changes, events, streams.WHOM_TO_PHONE, f"{run_dir}/out", f"{run_dir}/ck", NOW,
                               portions=3), 600)
    got = spark.read.parquet(f"{run_dir}/out").selectExpr("score", "customerName", "_metadata.file_path AS task")
    assert sorted((float(r.score), r.customerName) for r in got.collect()) == [
        (float(k), n) for k in range(60) for n in "AB"]
    assert got.select("task").distinct().count() == 3


def test_publishing_takes_no_sort(spark, run_dir, monkeypatch):
    records = spark.range(1000).selectExpr("CAST(id % 7 AS STRING) AS key", "CAST(id AS STRING) AS value")
    monkeypatch.setattr(type(records), "sortWithinPartitions", None)
    publish_batch = ledger.publisher(spark, "t", f"{run_dir}/topic", f"{run_dir}/ck", 3)
    publish_batch(records, 0)
    published = read_published(spark, f"{run_dir}/topic")
    assert published.select("value").distinct().count() == published.count() == 1000
    assert_gapless(published)
