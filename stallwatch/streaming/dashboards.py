"""Incremental aggregates for dashboards. Each job upserts only the rows that a batch changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators.frames import sum_columns, union_all, deduplicate
from stallwatch.plans import engagement, marts, monitoring, reconciliation, staging
from stallwatch.plans.changes import IS_LISTING_DELETE
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable, KeyedTable
from stallwatch.streaming.intake import DeduplicatingDecoder
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.workspace import materialize


class DashboardJob(StreamJob):
    """Base class for jobs that maintain a single output table with one row per key."""

    schema: str
    keys: Sequence[str]

    def __init__(self, source: Source, root: str):
        super().__init__(source, root)
        self.table = KeyedTable(
            self.spark, f"{self.root}/figures", self.schema, self.keys
        )

    def read(self) -> DataFrame:
        """Read the current metrics."""
        return self.table.read()


class SellerDeletes(DashboardJob):
    """Counts listing deletions per seller from log messages."""

    schema = "seller_id bigint, deletes bigint"
    keys = ("seller_id",)

    def __init__(self, source: Source, root: str):
        super().__init__(source, root)
        self._intake = DeduplicatingDecoder(self.spark, self.root)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("topic") == schemas.LISTINGS_TOPIC)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        new_deletes = self._intake.take(
            batch_df, batch, ["seller_id", "1L AS deletes"], IS_LISTING_DELETE
        )
        counts = union_all(
            [new_deletes, self.table.read(batch.id, keys_of=new_deletes)]
        )
        batch.write(
            self.table, counts.groupBy("seller_id").agg(*sum_columns("deletes"))
        )


class AlertsPerMinute(DashboardJob):
    """Counts alerts by type and minute from stored risk events, using Spark's built-in streaming aggregation."""

    output_mode = "update"
    schema = """minute_start timestamp_ntz, duplicates bigint, price_anomalies bigint, seller_velocity bigint,
        shared_phone bigint"""
    keys = ("minute_start",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return monitoring.alerts_per_minute(stream_df)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        # Spark commits aggregation state only when the batch is evaluated, so force that even if it is already stored.
        batch.write(
            self.table,
            materialize(batch_df) if self.table.has_batch(batch.id) else batch_df,
        )


class Funnel(DashboardJob):
    """Counts daily views, favorites and leads per category and location from interactions with known `listings`."""

    schema = """activity_date date, category string, location string, views bigint, favorites bigint, leads bigint,
        view_to_lead_rate double"""
    keys = marts.FUNNEL_KEY

    def __init__(self, source: Source, root: str, listings: DataFrame):
        super().__init__(source, root)
        self._listings = listings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("interaction_id")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_counts = materialize(
            engagement.build_daily_funnel(batch_df, self._listings)
        )
        stored_counts = self.table.read(batch.id, keys_of=batch_counts).select(
            *batch_counts.columns
        )
        funnel = (
            batch_counts.unionByName(stored_counts)
            .groupBy(*self.keys)
            .agg(*sum_columns(*marts.FUNNEL_STEPS))
        )
        batch.write(self.table, marts.with_lead_rate(funnel))


def _accumulate_sums(
    table: AppendTable, batch_sums: DataFrame, batch: Batch
) -> DataFrame:
    """Append a batch's partial sums per key and latency `value`, and return running totals for the affected keys."""
    batch_sums = table.write(batch.id, batch_sums)
    group_cols = [*table.keys, "value"]
    sum_cols = [column for column in batch_sums.columns if column not in group_cols]
    return (
        batch_sums.unionByName(table.read(batch.id, keys_of=batch_sums))
        .groupBy(*group_cols)
        .agg(*sum_columns(*sum_cols))
    )


class DetectorMetrics(DashboardJob):
    """Computes detector throughput, errors and exact latency percentiles per five-second window of broker time."""

    schema = """window_start timestamp_ntz, events bigint, events_per_sec double, errors bigint,
        latency_p50_ms double, latency_p95_ms double"""
    keys = ("window_start",)

    def __init__(self, source: Source, root: str):
        super().__init__(source, root)
        self._intake = DeduplicatingDecoder(self.spark, self.root)
        self._sums = AppendTable(
            self.spark,
            f"{self.root}/sums",
            monitoring.METRIC_SUMS_SCHEMA,
            ["window_ms"],
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.write(self.table, self._touched_readings(batch_df, batch))

    def _touched_readings(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        changes = self._intake.take(
            batch_df, batch, ["error", "op", "price", "price_before", "source_ts_ms"]
        )
        return monitoring.compute_detector_metrics(
            _accumulate_sums(self._sums, monitoring.to_metric_sums(changes), batch)
        )


class ServiceMetrics(DetectorMetrics):
    """Computes detector and archiver metrics for every five-second window that the log spans.

    Empty windows are included to distinguish an idle service from one that is down. Consumer lag comes from the
    latest of the `offset_snapshots` as of the end of each window.
    """

    schema = """service string, window_start timestamp_ntz, events bigint, events_per_sec double, lag bigint,
        latency_p50_ms double, latency_p95_ms double, errors bigint"""
    keys = ("service", "window_start")

    def __init__(self, source: Source, root: str, offset_snapshots: DataFrame):
        super().__init__(source, root)
        self._lags = reconciliation.compute_consumer_lag(offset_snapshots)
        self._all_topics = DeduplicatingDecoder(self.spark, f"{self.root}/all_topics")
        self._counts = AppendTable(
            self.spark,
            f"{self.root}/counts",
            "window_ms bigint, events bigint",
            ["window_ms"],
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        detector_future = batch.tasks.submit(self._touched_readings, batch_df, batch)
        messages = batch_df.selectExpr(
            *schemas.MESSAGE_ID,
            monitoring.WINDOW_START_EXPR,
            "nvl2(message_value, 1, 0) AS events",
        )
        messages = self._all_topics.unseen(
            deduplicate(messages, schemas.MESSAGE_ID), batch
        )
        batch_counts = self._counts.write(
            batch.id, messages.groupBy("window_ms").agg(*sum_columns("events"))
        )
        archiver_counts = batch_counts.unionByName(
            self._counts.read(batch.id, keys_of=batch_counts)
        )
        new_windows = monitoring.generate_new_windows(
            self._counts.read(before=batch.id), batch_counts
        )
        batch.write(
            self.table,
            monitoring.build_service_metrics(
                new_windows, detector_future.result(), archiver_counts, self._lags
            ),
        )


class TrustMetrics(DashboardJob):
    """Maintains the hourly `mart_trust_metrics` from lake rows of the risk topic, which may arrive out of order.

    A record replaces the one already counted for the same source message if it has a lower offset.
    """

    schema = """metric_hour timestamp_ntz, listings_scored bigint, flagged bigint, review bigint, duplicate_rate double,
        price_anomaly_rate double, velocity_alerts bigint, shared_phone_alerts bigint, avg_risk_score double,
        p95_latency_ms double"""
    keys = ("metric_hour",)

    _COUNTED = """kafka_partition int, kafka_offset bigint, source_partition int, source_offset bigint,
        risk_score double, flags array<string>, status string, event_ts timestamp_ntz, latency_ms bigint"""

    def __init__(self, source: Source, root: str):
        super().__init__(source, root)
        self._counted = KeyedTable(
            self.spark, f"{self.root}/counted", self._COUNTED, staging.SOURCE_POSITION
        )
        self._sums = AppendTable(
            self.spark, f"{self.root}/sums", marts.TRUST_SUMS_SCHEMA, self.keys
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("topic") == schemas.RISK_TOPIC)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        records = materialize(
            staging.first_risk_records(batch_df).drop("listing_id", "seller_id")
        )
        previous_df = self._counted.read(batch.id, keys_of=records)
        current_df = self._counted.write(
            batch.id, staging.deduplicate_risk_records(records.unionByName(previous_df))
        )
        delta_df = current_df.withColumn("sign", F.lit(1)).unionByName(
            previous_df.withColumn("sign", F.lit(-1))
        )
        sums = _accumulate_sums(
            self._sums, marts.to_trust_sums(delta_df, F.col("sign")), batch
        )
        batch.write(self.table, marts.compute_trust_metrics(sums))

    def read(self) -> DataFrame:
        """Read the current metrics, excluding hours whose records have all been retracted."""
        return super().read().filter("listings_scored > 0")
