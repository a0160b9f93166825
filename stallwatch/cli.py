"""Run the marketplace's trust, lake and warehouse jobs on Spark."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwatch import schemas
from stallwatch.jobs import lake_upkeep
from stallwatch.jobs.cloud import CloudConsumer, CloudStore
from stallwatch.jobs.cycle import BatchCycle
from stallwatch.jobs.growing_warehouse import GrowingWarehouse
from stallwatch.jobs.live_reports import LiveReports
from stallwatch.jobs.offset_history import OffsetHistory
from stallwatch.jobs.warehouse import ANALYTICS_SCHEMA, Warehouse
from stallwatch.operators.frames import create_local_df
from stallwatch.plans.reconciliation import get_current_cutoffs
from stallwatch.queries import (
    calibration,
    detection,
    ingestion,
    investigation,
    operations,
    reports,
    warehouse,
)
from stallwatch.rules import Limits
from stallwatch.session import build_session
from stallwatch.sources.benchmarks import read_benchmarks
from stallwatch.sources.dataset import read_export
from stallwatch.sources.lake import Lake, read_partitioned
from stallwatch.sources.log import (
    FileSource,
    KafkaSource,
    Replay,
    Source,
    send_to_kafka,
)
from stallwatch.sources.tables import SnapshotTable, find_superseded_folders
from stallwatch.streaming.archiver import Archiver, get_archiver_progress
from stallwatch.streaming.detector import Detector
from stallwatch.streaming.job import StreamJob
from stallwatch.streaming.risk_log import RiskLog
from stallwatch.trust.backfill import score_listings
from stallwatch.workspace import scratch_space

TOKEN_ENV_VAR = "STALLWATCH_TOKEN"

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        detection,
        ingestion,
        warehouse,
        investigation,
        operations,
        reports,
        calibration,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _create_log_source(
    spark: SparkSession, options: argparse.Namespace, topics: Sequence[str]
) -> Source:
    if options.kafka:
        return KafkaSource(spark, options.kafka, topics)
    if options.replay:
        return Replay(spark, options.replay, f"{options.state}/inbox", topics=topics)
    return FileSource(spark, options.landing)


def _run_streaming_job(job: StreamJob, options: argparse.Namespace) -> None:
    if options.every and not isinstance(job.source, Replay):
        job.keep_running(f"{options.every} seconds")
    else:
        job.drain()


def detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the listing changes on the log."""
    publish = send = partial(send_to_kafka, options.kafka) if options.kafka else None
    if options.risk_log:
        logged = read_partitioned(spark, options.risk_log, schemas.MESSAGES, "parquet")
        ends = logged.selectExpr(
            *schemas.LOG_PARTITION, "kafka_offset + 1 AS high_offset"
        )
        publish = RiskLog(
            spark, options.risk_log, f"{options.state}/risk_log_ends", ends
        ).publish
    source = _create_log_source(spark, options, schemas.CHANGE_TOPICS)
    benchmarks = read_benchmarks(spark, options.benchmarks)
    detector = Detector(
        source,
        options.state,
        benchmarks,
        publish,
        publish_poison=send,
        limits=options.limits,
    )
    _run_streaming_job(
        (
            detector.recover(Lake(spark, options.recover_from))
            if options.recover_from
            else detector
        ),
        options,
    )


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the log's messages in the lake."""
    source = _create_log_source(spark, options, schemas.ALL_TOPICS)
    _run_streaming_job(
        Archiver(source, options.state, Lake(spark, options.lake)), options
    )


def cycle(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Build, test and publish the warehouse, and reconcile it with the lake and the log."""
    commits = get_archiver_progress(spark, options.archiver_state).offsets
    readings = OffsetHistory(
        _create_log_source(spark, options, schemas.ALL_TOPICS),
        f"{options.warehouse}/offset_history",
    )

    def read_offsets() -> DataFrame:
        return readings.take_reading(commits.read(), [schemas.ARCHIVER_GROUP])

    target = (GrowingWarehouse if options.incremental else Warehouse)(
        spark, options.warehouse
    )
    job = BatchCycle(Lake(spark, options.lake), target, read_offsets, options.schema)
    return job.repeat(options.every) if options.every else job.run()


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the lake into few files without repeated messages, and verify the copy."""
    return lake_upkeep.compact_into(
        Lake(spark, options.lake), Lake(spark, options.into), options.since
    )


def repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Put archived messages that the lake has lost back into it, from stored messages or recovered lake files."""

    def rows(path: str | None, schema: str) -> DataFrame:
        return (
            spark.read.schema(schema).parquet(path)
            if path
            else create_local_df(spark, [], schema)
        )

    cutoffs = get_current_cutoffs(
        get_archiver_progress(spark, options.archiver_state).offsets.read()
    )
    sources = rows(options.messages, schemas.MESSAGES), rows(
        options.recovered, schemas.LAKE
    )
    return lake_upkeep.backfill_missing_messages(
        Lake(spark, options.lake),
        cutoffs,
        *sources,
        SnapshotTable(spark, options.still_missing),
    )


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders of table versions that later ones have replaced, for their owner to remove."""
    for folder in find_superseded_folders(spark, options.root.rstrip("/")):
        print(folder)


def bootstrap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a database export into the lake as snapshot rows."""
    exported_at = datetime.fromisoformat(options.exported_at)
    lake_upkeep.bootstrap(
        Lake(spark, options.lake), read_export(spark, options.export), exported_at
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a whole database export, replacing the scores of an earlier backfill."""
    export = read_export(spark, options.export)
    benchmarks = read_benchmarks(spark, options.benchmarks)
    scores = score_listings(export.listings, export.sellers, benchmarks, options.limits)
    SnapshotTable(spark, options.table).replace(scores)


def cloud(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Store cloud deliveries and their price alerts. The HTTP token is read from STALLWATCH_TOKEN."""
    benchmarks = read_benchmarks(spark, options.benchmarks)
    token = os.environ[TOKEN_ENV_VAR]
    if options.every:
        landing = FileSource(spark, options.deliveries, schemas.CLOUD_DELIVERIES)
        return _run_streaming_job(
            CloudConsumer(landing, options.store, benchmarks, token), options
        )
    deliveries = spark.read.schema(schemas.CLOUD_DELIVERIES).parquet(options.deliveries)
    return CloudStore(spark, options.store).ingest(deliveries, benchmarks, token)


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a lookup or a dashboard panel from the tables of the running jobs."""
    reports = LiveReports(
        spark,
        options.detector_state,
        options.archiver_state,
        options.warehouse,
        options.as_of,
    )
    answer = getattr(reports, options.name)
    return answer(
        **{
            name: getattr(options, name)
            for name in inspect.signature(answer).parameters
        }
    )


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries on a dataset folder."""
    return QUERIES[options.name](spark, options.data)


_HELP = {
    "state": "folder for the job's checkpoint and tables",
    "detector-state": "the detector's state folder",
    "archiver-state": "the archiver's state folder",
    "benchmarks": "CSV of category, location and median_price",
    "limits": 'limits and weights that differ from the defaults, such as {"churn_edits": 6}',
    "lake": "root folder of the lake",
    "into": "new root folder for the compacted lake",
    "still-missing": "folder of the table of offset ranges that stay lost",
    "warehouse": "root folder of the warehouse",
    "root": "a job's state folder, a warehouse or one table",
    "export": "folder with sellers.parquet, listings.parquet and listing_interactions.parquet",
    "exported-at": "UTC time of the export, such as 2025-03-01T00:00",
    "table": "folder of the table of scores",
    "deliveries": "Parquet file or folder of deliveries",
    "store": "root folder for the raw changes and the alerts",
    "data": "folder with the tables as <name>.parquet",
}


def _limits(text: str) -> Limits:
    try:
        return Limits(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_report_subcommands(parser: argparse.ArgumentParser) -> None:
    """One subcommand per live report, with the report's parameters as its options."""
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time that counts as now"
    )
    reports = parser.add_subparsers(dest="name", required=True)
    for name, method in vars(LiveReports).items():
        if not name.startswith("_"):
            subparser = reports.add_parser(
                name, help=method.__doc__, description=method.__doc__
            )
            for parameter in list(inspect.signature(method).parameters.values())[1:]:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    type=parameter.annotation,
                    default=parameter.default,
                    required=required,
                )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stallwatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--output",
        help="new folder for the command's result; by default its first rows are shown",
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *required: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in required:
            subparser.add_argument(f"--{name}", required=True, help=_HELP[name])
        return subparser

    detecting = command(detect, "state", "benchmarks")
    detecting.add_argument(
        "--risk-log",
        metavar="FOLDER",
        help="publish risk records as message files in this folder",
    )
    detecting.add_argument(
        "--recover-from",
        metavar="LAKE",
        help="first rebuild lost state from this lake, once",
    )
    consumers = [detecting, command(archive, "state", "lake")]
    cycling = command(cycle, "lake", "archiver-state", "warehouse")
    cycling.set_defaults(replay=None)
    for reader in (*consumers, cycling):
        log = reader.add_mutually_exclusive_group(required=True)
        log.add_argument(
            "--kafka", metavar="SERVERS", help="the log is on these brokers"
        )
        log.add_argument(
            "--landing",
            metavar="FOLDER",
            help="the log is the message files that land in a folder",
        )
        if reader in consumers:
            log.add_argument(
                "--replay",
                metavar="PATH",
                help="replay stored messages in their original order, once",
            )
    cycling.add_argument(
        "--schema", default=ANALYTICS_SCHEMA, help="catalog schema to publish to"
    )
    cycling.add_argument(
        "--incremental",
        action="store_true",
        help="parse only messages that no earlier cycle saw",
    )
    for repeating in (
        *consumers,
        cycling,
        command(cloud, "deliveries", "benchmarks", "store"),
    ):
        repeating.add_argument(
            "--every", type=int, metavar="SECONDS", help="keep running at this interval"
        )
    command(compact, "lake", "into").add_argument(
        "--since", type=date.fromisoformat, help="first day to copy"
    )
    repairing = command(repair, "lake", "archiver-state", "still-missing")
    repairing.add_argument("--messages", metavar="PATH", help="stored log messages")
    repairing.add_argument(
        "--recovered",
        metavar="PATH",
        help="lake files from a backup or a late delivery",
    )
    command(superseded, "root")
    command(bootstrap, "export", "exported-at", "lake")
    for scoring in (detecting, command(backfill, "export", "benchmarks", "table")):
        scoring.add_argument(
            "--limits",
            type=_limits,
            default=Limits(),
            metavar="JSON",
            help=_HELP["limits"],
        )
    _add_report_subcommands(
        command(report, "detector-state", "archiver-state", "warehouse")
    )
    command(query, "data").add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments`, or else the command line, names."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.run is cloud and not os.environ.get(TOKEN_ENV_VAR):
        parser.error(f"{TOKEN_ENV_VAR} is not set")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallwatch").setLevel(logging.INFO)
    spark = build_session(options.master)
    with scratch_space(spark):
        result = options.run(spark, options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(truncate=60)
