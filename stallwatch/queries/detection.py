"""Queries that run the risk detector and its individual signals."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.plans import changes, risk_records
from stallwatch.schemas import (
    CHANGE_TOPICS,
    LISTINGS_TOPIC,
    POSITION,
    RISK_TOPIC,
    SELLERS_TOPIC,
)
from stallwatch.sources.dataset import (
    read_table,
    replay_table,
    open_stored_lake,
    stream_table,
)
from stallwatch.sources.tables import SnapshotTable
from stallwatch.streaming import signals
from stallwatch.streaming.dashboards import SellerDeletes
from stallwatch.streaming.detector import Detector
from stallwatch.streaming.risk_tables import LatestRisk, RiskLoader
from stallwatch.trust import backfill, prices, velocity
from stallwatch.workspace import allocate_folder


def _run_signal(
    spark: SparkSession, data_dir: str, signal: type[signals.Signal]
) -> DataFrame:
    root = allocate_folder(spark, "signal")
    backlog = replay_table(
        spark, data_dir, "topic_messages", (LISTINGS_TOPIC, SELLERS_TOPIC)
    )
    monitor = signals.SignalMonitor(backlog, root, signal(spark, f"{root}/state"))
    return monitor.drain().findings.read()


def detect_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector over the backlog and return its risk table."""
    backlog = replay_table(spark, data_dir, "topic_messages", CHANGE_TOPICS)
    detector = Detector(
        backlog,
        allocate_folder(spark, "detector"),
        read_table(spark, data_dir, "benchmark_prices"),
    )
    return detector.drain().tables.risk.read().drop("kafka_ts_ms", "processed_at")


def detector_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the detector's state from the lake, then score the backlog messages that are not yet archived."""
    backlog = replay_table(spark, data_dir, "topic_messages", CHANGE_TOPICS)
    detector = Detector(
        backlog,
        allocate_folder(spark, "detector"),
        read_table(spark, data_dir, "benchmark_prices"),
    )
    return (
        detector.recover(open_stored_lake(spark, data_dir))
        .drain()
        .tables.risk.read()
        .drop("kafka_ts_ms", "processed_at")
    )


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's listing changes that are eligible for scoring: creates, snapshots and price edits."""
    messages = changes.deduplicate_messages(
        read_table(spark, data_dir, "topic_messages")
    )
    return changes.select_scored_events(changes.decode(messages))


def near_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the text of each new listing in the stream is a near-duplicate of an earlier listing's."""
    return _run_signal(spark, data_dir, signals.DuplicateText)


def duplicate_image_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new listing in the stream for a near-duplicate of an earlier photo and report the match distance."""
    return _run_signal(spark, data_dir, signals.DuplicatePhoto)


def stream_seller_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new listing in the stream, count the seller's listings in the trailing ten minutes."""
    return _run_signal(spark, data_dir, signals.SellerVelocity)


def stream_price_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each price edit in the stream, return the running edit count in the listing's current one-hour window."""
    return _run_signal(spark, data_dir, signals.PriceChurn)


def stream_shared_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scored change in the stream, return the seller's phone and the accounts that had used it by then."""
    return _run_signal(spark, data_dir, signals.SharedPhone)


def price_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scored car or classified price to the rolling median of the last 200 in its subcategory."""
    return _run_signal(spark, data_dir, signals.RollingPrice)


def price_benchmark_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scored property price to the benchmark for its location."""
    compared = prices.compare_to_benchmark(
        scored_events(spark, data_dir), read_table(spark, data_dir, "benchmark_prices")
    )
    return compared.select(
        *POSITION, "listing_id", "location", "price", "median_price", "price_flag"
    )


def seller_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full backlog and return the cumulative count of listing deletions per seller."""
    backlog = stream_table(spark, data_dir, "topic_messages")
    return (
        SellerDeletes(backlog, allocate_folder(spark, "seller-deletes")).drain().read()
    )


def seller_velocity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller velocity over the exported listings to detect posting bursts."""
    return velocity.compute_velocity_by_creation_time(
        read_table(spark, data_dir, "listings")
    )


def detect_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every exported listing and store the scores as a table."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("listings", "sellers", "benchmark_prices")
    )
    return SnapshotTable(spark, allocate_folder(spark, "backfill")).replace(
        backfill.score_listings(*tables)
    )


def risk_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored risk events with the current flag weights."""
    return risk_records.rescore(read_table(spark, data_dir, "risk_events"))


def risk_messages_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored risk events to an output directory as keyed JSON messages."""
    messages = risk_records.with_message(read_table(spark, data_dir, "risk_events"))
    outbox = SnapshotTable(spark, allocate_folder(spark, "risk-messages"))
    return outbox.replace(
        messages.select("risk_event_id", "topic", "message_key", "message_value")
    )


def risk_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake's risk records into the stored risk table, inserting only new keys, and return the table."""
    records = replay_table(spark, data_dir, "raw_lake", [RISK_TOPIC])
    existing_events = read_table(spark, data_dir, "risk_events")
    return (
        RiskLoader(records, allocate_folder(spark, "risk-loader"), existing_events)
        .drain()
        .table.read()
    )


def latest_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from the lake's risk topic and return the last written record for each listing."""
    return (
        LatestRisk(
            stream_table(spark, data_dir, "raw_lake"),
            allocate_folder(spark, "latest-risk"),
        )
        .drain()
        .read()
    )
