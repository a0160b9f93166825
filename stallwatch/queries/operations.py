"""Pipeline health queries: reconciliation, consumer lag, latency and the operations dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwatch.jobs.offset_history import OffsetHistory
from stallwatch.plans import history, monitoring, reconciliation, staging
from stallwatch.queries import defaults
from stallwatch.sources.dataset import read_table, stream_table
from stallwatch.streaming import dashboards
from stallwatch.workspace import allocate_folder


def recon_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake against every recorded archiver cutoff to show when messages were lost or duplicated."""
    cutoffs = reconciliation.get_all_cutoffs(
        read_table(spark, data_dir, "offset_snapshots")
    )
    return reconciliation.reconcile_history(
        cutoffs, read_table(spark, data_dir, "raw_lake")
    )


def lake_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the committed offset ranges that are missing from the lake and must be archived again."""
    cutoffs = reconciliation.get_current_cutoffs(
        read_table(spark, data_dir, "offset_snapshots")
    )
    return reconciliation.find_missing_ranges(
        cutoffs, read_table(spark, data_dir, "raw_lake")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag at every offset snapshot."""
    return reconciliation.compute_consumer_lag(
        read_table(spark, data_dir, "offset_snapshots")
    )


def log_offset_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the backlog's offsets and report the lag and oldest pending message time per consumer and partition."""
    offset_history = OffsetHistory(
        stream_table(spark, data_dir, "topic_messages"),
        allocate_folder(spark, "offset-history"),
    )
    snapshot = offset_history.take_reading(
        read_table(spark, data_dir, "offset_snapshots")
    ).drop("taken_at")
    return reconciliation.with_oldest_pending(
        snapshot, read_table(spark, data_dir, "topic_messages")
    )


def unscored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lake's listing changes that are eligible for scoring but have no risk record."""
    lake = read_table(spark, data_dir, "raw_lake")
    return reconciliation.find_unscored_changes(
        staging.stg_listings(lake), staging.stg_risk_events(lake)
    )


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lake's listing changes whose old price doesn't match the previous change's new price."""
    return history.find_chain_breaks(
        staging.stg_listings(read_table(spark, data_dir, "raw_lake"))
    )


def latest_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reconciliation result for each topic."""
    return monitoring.get_latest_reconciliation(
        read_table(spark, data_dir, "recon_results")
    )


def ops_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest detector latency, the total error count and the unresolved reconciliation mismatches."""
    service_metrics = read_table(spark, data_dir, "service_metrics")
    return monitoring.headline(
        service_metrics, read_table(spark, data_dir, "recon_results")
    )


def latest_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each consumer service."""
    return monitoring.get_latest_service_metrics(
        read_table(spark, data_dir, "service_metrics")
    )


def metrics_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.DASHBOARD_START,
    end: datetime = defaults.DASHBOARD_END,
) -> DataFrame:
    """Return the throughput, lag and latency time series for a time range."""
    return monitoring.build_metric_series(
        read_table(spark, data_dir, "service_metrics"), start, end
    )


def status_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored events per minute and status."""
    return monitoring.count_statuses_per_minute(
        read_table(spark, data_dir, "risk_events")
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of commit-to-score latency."""
    return monitoring.estimate_daily_latency(read_table(spark, data_dir, "risk_events"))


def commit_to_score_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50 and p95 commit-to-score latency per Kafka partition."""
    return monitoring.compute_partition_latency(
        read_table(spark, data_dir, "risk_events")
    )


def alerts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored risk events and return the alert counts per minute."""
    risk_events = stream_table(spark, data_dir, "risk_events")
    return (
        dashboards.AlertsPerMinute(risk_events, allocate_folder(spark, "alerts"))
        .drain()
        .read()
    )


def detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return detector metrics in five-second windows of broker time."""
    backlog = stream_table(spark, data_dir, "topic_messages")
    return (
        dashboards.DetectorMetrics(backlog, allocate_folder(spark, "readings"))
        .drain()
        .read()
    )


def service_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detector and archiver metrics for every five-second window of the backlog, including idle windows."""
    backlog = stream_table(spark, data_dir, "topic_messages")
    snapshots = read_table(spark, data_dir, "offset_snapshots")
    return (
        dashboards.ServiceMetrics(
            backlog, allocate_folder(spark, "heartbeats"), snapshots
        )
        .drain()
        .read()
    )


def stream_trust_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake's risk records and return the hourly trust metrics."""
    records = stream_table(spark, data_dir, "raw_lake")
    return (
        dashboards.TrustMetrics(records, allocate_folder(spark, "trust-metrics"))
        .drain()
        .read()
    )
