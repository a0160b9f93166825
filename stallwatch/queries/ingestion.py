"""Queries that ingest the CDC log, cloud deliveries and database exports into the lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwatch import schemas
from stallwatch.jobs import lake_upkeep
from stallwatch.jobs.cloud import CloudStore
from stallwatch.operators.frames import deduplicate
from stallwatch.operators.offsets import build_offset_bitmaps
from stallwatch.plans import changes, cloud, exports, quality, reconciliation
from stallwatch.queries import defaults
from stallwatch.sources.benchmarks import read_benchmarks, write_benchmarks
from stallwatch.sources.dataset import (
    read_export,
    read_table,
    stream_table,
    create_working_lake,
)
from stallwatch.sources.lake import Lake
from stallwatch.sources.tables import SnapshotTable
from stallwatch.streaming.archiver import Archiver
from stallwatch.streaming.intake import PoisonMessageFilter
from stallwatch.workspace import materialize, allocate_folder


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode the valid CDC messages of all three source tables into a common schema."""
    messages = changes.deduplicate_messages(
        read_table(spark, data_dir, "topic_messages")
    )
    return changes.uniform_changes(changes.decode(messages))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC messages that the detector can't process, with the rejection reason."""
    job = PoisonMessageFilter(
        stream_table(spark, data_dir, "topic_messages"),
        allocate_folder(spark, "poison-filter"),
    )
    return job.drain().dead_letters.read()


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the backlog into an empty lake and return the deduplicated messages."""
    lake = Lake(spark, allocate_folder(spark, "lake"))
    Archiver(
        stream_table(spark, data_dir, "topic_messages"),
        allocate_folder(spark, "archiver"),
        lake,
    ).drain()
    return deduplicate(lake.read(), schemas.MESSAGE_ID)


def lake_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the archiver from its committed offsets and report coverage per Kafka partition before and after."""
    lake = create_working_lake(spark, data_dir)
    snapshots = read_table(spark, data_dir, "offset_snapshots")
    Archiver(
        stream_table(spark, data_dir, "topic_messages"),
        allocate_folder(spark, "archiver"),
        lake,
        snapshots,
    ).drain()
    return reconciliation.compute_lake_coverage(
        build_offset_bitmaps(read_table(spark, data_dir, "raw_lake")), lake.read()
    )


def lake_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a partitioned copy of the lake and summarize each partition."""
    return lake_upkeep.summarize_partitions(create_working_lake(spark, data_dir).read())


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate the lake, then report row and file counts per topic and day."""
    return lake_upkeep.compact(create_working_lake(spark, data_dir))


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing messages from the backlog or the lake increment and report the outcome per missing range."""
    cutoffs = reconciliation.get_current_cutoffs(
        read_table(spark, data_dir, "offset_snapshots")
    )
    sources = (
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "lake_increment")
    )
    still_missing = SnapshotTable(spark, allocate_folder(spark, "still-missing"))
    return lake_upkeep.backfill_missing_messages(
        create_working_lake(spark, data_dir), cutoffs, *sources, still_missing
    )


def snapshot_bootstrap(
    spark: SparkSession, data_dir: str, exported_at: datetime = defaults.EXPORTED_AT
) -> DataFrame:
    """Bootstrap a lake from the database export and return its snapshot rows."""
    lake = Lake(spark, allocate_folder(spark, "lake"))
    lake_upkeep.bootstrap(lake, read_export(spark, data_dir), exported_at)
    row_id_expr = f"{exports.SNAPSHOT_ROW_ID} AS row_id"
    return lake.read().selectExpr(
        "topic", row_id_expr, "op", "source_ts_ms", "key_json", "after_json"
    )


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exported rows that violate a source constraint and count the violations per constraint."""
    export = read_export(spark, data_dir)
    violations = SnapshotTable(spark, allocate_folder(spark, "violations")).replace(
        quality.find_export_violations(export)
    )
    return quality.summarize_violations(export, violations)


def listings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lake's changes into a stored copy of the exported listings in a single batch."""
    table = SnapshotTable(spark, allocate_folder(spark, "listings"))
    listings = table.replace(read_table(spark, data_dir, "listings"))
    return table.replace(
        exports.apply_listing_changes(listings, read_table(spark, data_dir, "raw_lake"))
    )


def cloud_ingest(
    spark: SparkSession, data_dir: str, token: str = defaults.DEMO_TOKEN
) -> DataFrame:
    """Run cloud ingestion with the benchmarks supplied as CSV and return one receipt per delivery."""
    benchmark_path = allocate_folder(spark, "benchmarks")
    write_benchmarks(read_table(spark, data_dir, "benchmark_prices"), benchmark_path)
    store = CloudStore(spark, allocate_folder(spark, "cloud"))
    return store.ingest(
        read_table(spark, data_dir, "cloud_deliveries"),
        read_benchmarks(spark, benchmark_path),
        token,
    )


def cloud_raw_rows(
    spark: SparkSession, data_dir: str, token: str = defaults.DEMO_TOKEN
) -> DataFrame:
    """Write the changes from accepted cloud deliveries, partitioned by hour received, and read them back."""
    store = CloudStore(spark, allocate_folder(spark, "cloud"))
    raw = cloud.to_raw_rows(
        cloud.parse_deliveries(read_table(spark, data_dir, "cloud_deliveries"), token)
    )
    store.raw.add(materialize(raw))
    return store.raw.read()


def cloud_price_alerts(
    spark: SparkSession, data_dir: str, token: str = defaults.DEMO_TOKEN
) -> DataFrame:
    """Write the price alerts from cloud ingestion as JSON Lines and read them back."""
    store = CloudStore(spark, allocate_folder(spark, "cloud"))
    raw = cloud.to_raw_rows(
        cloud.parse_deliveries(read_table(spark, data_dir, "cloud_deliveries"), token)
    )
    store.alerts.add(
        materialize(
            cloud.detect_price_alerts(
                raw, read_table(spark, data_dir, "benchmark_prices")
            )
        )
    )
    return store.alerts.read().drop("dt", "hour")
