"""Command line for spark-submit: the streaming jobs and any batch job over landed tables.

Examples::

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 \\
        --py-files streamenrich.zip streamenrich/cli.py risk-feed \\
        --transport kafka --bootstrap-servers broker:9092 \\
        --changes-topic redis-server --events-topic risk-scores --output-topic fall-risks \\
        --checkpoint hdfs:///checkpoints/risk-feed

    python -m streamenrich.cli birth-years --changes /data/topics/change_feed
        # prints every micro-batch

    python -m streamenrich.cli batch completed_assessments --data-dir /data/landed \\
        --output /data/out/completed_assessments
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from streamenrich.plans import (
    assessments,
    decoding,
    encoding,
    enrichment,
    landing,
    model,
    profiles,
    risk,
    sorted_sets,
)
from streamenrich.sources import offsets_at, read_topic
from streamenrich.streaming import jobs
from streamenrich.streaming.sql import sql_stream

BATCH_JOBS = {
    name: getattr(module, name)
    for module in (assessments, decoding, encoding, enrichment, landing, model, profiles, risk,
                   sorted_sets)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}


def _trigger(args) -> dict | None:
    if args.once:
        return {"availableNow": True}
    if args.interval:
        return {"processingTime": args.interval}
    return None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamenrich")
    sub = parser.add_subparsers(dest="job", required=True)

    def stream_args(p):
        p.add_argument("--transport", choices=["file", "kafka"], default="file")
        p.add_argument("--bootstrap-servers")
        p.add_argument("--starting-offsets", default="earliest")
        p.add_argument("--checkpoint", help="needed with an output; a console job starts over")
        p.add_argument("--state-partitions", type=int)
        p.add_argument("--rocksdb", action="store_true")
        p.add_argument("--once", action="store_true", help="catch up and stop")
        p.add_argument("--interval", help="micro-batch interval, e.g. '10 seconds'")
        p.add_argument("--max-per-trigger", type=int,
                       help="cap each micro-batch: Kafka offsets or files per topic")

    p = sub.add_parser("birth-years", help="decode profiles; console unless --output")
    stream_args(p)
    p.add_argument("--changes", help="file-transport topic folder")
    p.add_argument("--topic", default="redis-server")
    p.add_argument("--output")

    p = sub.add_parser("risk-scores", help="decode risk events; console unless --output")
    stream_args(p)
    p.add_argument("--events", help="file-transport topic folder")
    p.add_argument("--topic", default="risk-scores")
    p.add_argument("--output")

    p = sub.add_parser("risk-feed", help="the enriched risk feed")
    stream_args(p)
    p.add_argument("--changes")
    p.add_argument("--events")
    p.add_argument("--changes-topic", default="redis-server")
    p.add_argument("--events-topic", default="risk-scores")
    p.add_argument("--output-topic", default="fall-risks")
    p.add_argument("--output", help="output folder for the file transport")
    p.add_argument("--split-heavy", type=int, metavar="SCORES",
                   help="deal customers with more scores than this over several state partitions")
    p.add_argument("--partitions", type=int,
                   help="file transport: land the output with partitions and offsets")
    p.add_argument("--from-time", help="publish scores from this moment on, e.g. 2026-08-01T00:00:00Z")

    p = sub.add_parser("sql", help="run SQL text over live views of both topics")
    stream_args(p)
    p.add_argument("text", help="e.g. 'select customer, score from CustomerRisk'")
    p.add_argument("--changes")
    p.add_argument("--events")
    p.add_argument("--changes-topic", default="redis-server")
    p.add_argument("--events-topic", default="risk-scores")
    p.add_argument("--output", help="folder for the answer; the console if missing")
    p.add_argument("--complete", action="store_true",
                   help="for texts with GROUP BY: write the whole answer for each micro-batch")

    p = sub.add_parser("batch", help="run a batch job over landed tables and write Parquet")
    p.add_argument("name", choices=sorted(BATCH_JOBS))
    p.add_argument("--data-dir", required=True)
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    if args.job != "batch" and args.checkpoint is None and (args.output or args.job == "risk-feed"):
        parser.error("an output needs a --checkpoint")
    spark = SparkSession.builder.appName(f"streamenrich-{args.job}").getOrCreate()
    if args.job == "batch":
        BATCH_JOBS[args.name](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
        return
    common = dict(transport=args.transport, bootstrap_servers=args.bootstrap_servers)
    with jobs.query_settings(spark, args.state_partitions, args.rocksdb):
        if args.job == "birth-years":
            q = jobs.birth_years_stream(spark, args.changes, args.output, args.checkpoint,
                                        _trigger(args), starting_offsets=args.starting_offsets,
                                        topic=args.topic, max_per_trigger=args.max_per_trigger,
                                        **common)
        elif args.job == "risk-scores":
            q = jobs.risk_scores_stream(spark, args.events, args.output, args.checkpoint,
                                        _trigger(args), starting_offsets=args.starting_offsets,
                                        topic=args.topic, max_per_trigger=args.max_per_trigger,
                                        **common)
        else:
            def topic(name, path, stream=True):
                return read_topic(spark, name, path=path, starting_offsets=args.starting_offsets,
                                  stream=stream, max_per_trigger=args.max_per_trigger, **common)

            if args.job == "sql":
                q = sql_stream(topic(args.changes_topic, args.changes),
                               topic(args.events_topic, args.events), args.text, args.output,
                               args.checkpoint, _trigger(args), args.complete)
            else:
                events_from = args.from_time and offsets_at(
                    topic(args.events_topic, args.events, False), args.events_topic, args.from_time)
                q = jobs.risk_feed_stream(spark, args.changes, args.events, args.output,
                                          args.checkpoint, _trigger(args),
                                          output_topic=args.output_topic,
                                          changes_topic=args.changes_topic,
                                          events_topic=args.events_topic,
                                          split_heavy=args.split_heavy, partitions=args.partitions,
                                          starting_offsets=args.starting_offsets,
                                          events_from=events_from,
                                          max_per_trigger=args.max_per_trigger, **common)
    q.awaitTermination()


if __name__ == "__main__":
    main()
