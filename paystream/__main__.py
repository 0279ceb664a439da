"""Command line: run one job over a folder of tables and write its result.

    python -m paystream list
    python -m paystream run <job> <tables_dir> <output_dir> [--format parquet]
        [--since 2026-03-02T00:00:00Z] [--card-id card_000000001] [--rows 30]
    python -m paystream daily-close <tables_dir> <deployment_dir>
    python -m paystream stream <deployment_dir> --tables <tables_dir>
    python -m paystream stream <deployment_dir> --topic-option kafka.bootstrap.servers=... --topic-option subscribe=...

``run`` writes the job's DataFrame to ``output_dir``. Reports take the instant,
the card and the number of rows they are about. ``daily-close`` takes in
new messages and brings the daily summary up to date through the streaming
pipeline, whose tables and checkpoints stay in ``deployment_dir`` for the next
night. It then reconciles the layers. Both ``daily-close`` and
``run reconcile_layers`` exit with status 1 when the reconciliation fails.
``stream`` runs landing, cleaning, quarantine, merchant metrics and velocity
alerts together until it is stopped; it continues from what ``deployment_dir``
holds and exits with an error when a stream fails.
On a cluster, launch it with spark-submit so the cluster's settings
(master, ``spark.checkpoint.dir``, shuffle partitions) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import Row

from paystream.operators.quality import ReconciliationFailed, require_passed
from paystream.plans import jobs as batch_jobs
from paystream.session import build_session
from paystream.sources.tables import TableSet
from paystream.sources.topic import topic_stream
from paystream.streaming import continuous
from paystream.streaming import jobs as stream_jobs
from paystream.streaming.pipeline import LayerPaths

STREAMING = {
    "land_bronze": stream_jobs.land_bronze,
    "quarantine_rejects": stream_jobs.quarantine_rejects,
    "refine_silver": stream_jobs.refine_silver,
    "stream_merchant_metrics": stream_jobs.stream_merchant_metrics,
    "stream_velocity_alerts": stream_jobs.stream_velocity_alerts,
    "stream_daily_summary": stream_jobs.stream_daily_summary,
    "stream_dead_letters": stream_jobs.stream_dead_letters,
    "dead_letters": stream_jobs.dead_letters,
    "reprocess_quarantine": stream_jobs.reprocess_quarantine,
    "republish_and_rebuild": stream_jobs.republish_and_rebuild,
    "stream_enriched_silver": stream_jobs.stream_enriched_silver,
    "stream_card_profiles": stream_jobs.stream_card_profiles,
    "dedup_within_watermark": stream_jobs.dedup_within_watermark,
}

REPORT_OPTIONS = ("since", "card_id", "rows")


def _batch_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(batch_jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == batch_jobs.__name__
    )


def _gate(check: Row) -> int:
    """Report a reconciliation row; the exit status is 1 when it does not pass."""
    print(check.asDict())
    try:
        require_passed(check)
    except ReconciliationFailed as err:
        print(err, file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paystream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--format", default="parquet")
    run.add_argument("--streaming", action="store_true", help="use the streaming variant where one exists")
    run.add_argument("--since", help="report on rows received from this instant on")
    run.add_argument("--card-id", help="the card to report on")
    run.add_argument("--rows", type=int, help="how many rows to report")
    close = sub.add_parser("daily-close")
    close.add_argument("tables_dir")
    close.add_argument("deployment_dir")
    stream = sub.add_parser("stream")
    stream.add_argument("deployment_dir")
    stream.add_argument("--tables", help="folder with a topic export and the cleaned table to start from")
    stream.add_argument("--topic-option", action="append", default=[], help="name=value option of a live topic")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("batch:", " ".join(_batch_names()))
        print("streaming:", " ".join(sorted(STREAMING)))
        return 0

    if args.command == "daily-close":
        spark = build_session(app_name="paystream-daily-close")
        row = stream_jobs.daily_close(spark, args.tables_dir, paths=LayerPaths(args.deployment_dir)).first()
        return _gate(row)

    if args.command == "stream":
        if bool(args.tables) == bool(args.topic_option):
            parser.error("name either a tables folder or the options of a live topic")
        spark = build_session(app_name="paystream-stream")
        if args.tables:
            tables = TableSet(args.tables)
            topic, settled = stream_jobs.topic(spark, tables), tables.settled(spark)
        else:
            options = dict(option.split("=", 1) for option in args.topic_option)
            topic, settled = topic_stream(spark, fmt="kafka", options=options), None
        continuous.watch(spark, continuous.start(spark, topic, LayerPaths(args.deployment_dir), settled))
        return 0

    fn = STREAMING.get(args.job) if args.streaming else None
    fn = fn or getattr(batch_jobs, args.job, None) or STREAMING.get(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job}")
    options = {name: value for name in REPORT_OPTIONS if (value := getattr(args, name)) is not None}
    if unknown := options.keys() - inspect.signature(fn).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(app_name="paystream-run")
    fn(spark, args.tables_dir, **options).write.format(args.format).save(args.output_dir)
    if args.job == "reconcile_layers":
        return _gate(spark.read.format(args.format).load(args.output_dir).first())
    return 0


if __name__ == "__main__":
    sys.exit(main())
