"""Lookups and dashboard queries on the tables maintained by a running detector, archiver and batch cycle."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions import times
from stallwatch.jobs.cycle import reconciliation_history
from stallwatch.jobs.warehouse import Warehouse
from stallwatch.operators.frames import create_local_df
from stallwatch.plans import monitoring, serving
from stallwatch.plans.staging import SOURCE_POSITION
from stallwatch.streaming.archiver import get_archiver_progress
from stallwatch.streaming.detector import DetectorTables


class LiveReports:
    """Read-only reports, one per public method, that never affect the running jobs. `as_of` defaults to now."""

    def __init__(
        self,
        spark: SparkSession,
        detector_root: str,
        archiver_root: str,
        warehouse_root: str,
        as_of: datetime | None = None,
    ):
        self._spark, self._as_of = spark, as_of
        self._detector = DetectorTables(spark, detector_root)
        self._archiver = get_archiver_progress(spark, archiver_root)
        self._warehouse = Warehouse(spark, warehouse_root)

    def listing_risk(self, listing_id: int) -> DataFrame:
        """Return a listing's latest risk record, or no rows if it has never been scored."""
        latest = self._detector.latest_risk.read(
            keys_of=self._key("listing_id", listing_id)
        )
        return latest.select(
            "listing_id", "risk_score", "flags", "status", "latency_ms"
        )

    def seller_health(self, seller_id: int) -> DataFrame:
        """Return a seller's health as of the last cycle, with their listing activity in the last ten minutes."""
        health = (
            self._warehouse.tables["mart_seller_health"]
            .read()
            .filter(F.col("seller_id") == seller_id)
        )
        postings = self._detector.velocity.postings.read(
            keys_of=self._key("seller_id", seller_id)
        )
        timestamped_postings = postings.withColumn(
            "created_at", times.from_epoch_us(F.col("created"))
        )
        return serving.build_live_seller_health(
            health, timestamped_postings, self._now()
        )

    def risk_totals(self) -> DataFrame:
        """Return the counts of scored, review and watch events, and the duplicate rate."""
        return serving.risk_totals(self._risk_events())

    def risk_events(
        self, status: str = serving.ANY_STATUS, count: int = 50
    ) -> DataFrame:
        """Return the latest risk events, optionally filtered by status."""
        return serving.get_latest_events(self._risk_events(), status, count)

    def review_queue(self, count: int = 20) -> DataFrame:
        """Return the latest events that need moderator review."""
        return serving.review_queue(self._risk_events(), count)

    def velocity_sellers(self, count: int = 15) -> DataFrame:
        """Return the sellers with the most velocity alerts."""
        return serving.get_top_velocity_sellers(self._risk_events(), count)

    def alerts(self, minutes: int = 30) -> DataFrame:
        """Return per-minute alert counts by type over the last `minutes` minutes."""
        return monitoring.alerts_per_minute(self._processed_in_last(minutes))

    def statuses(self, minutes: int = 30) -> DataFrame:
        """Return per-minute counts of scored events by status over the last `minutes` minutes."""
        return monitoring.count_statuses_per_minute(self._processed_in_last(minutes))

    def funnel(self, days: int = 7) -> DataFrame:
        """Return the marketplace funnel per category over the last `days` days."""
        funnel = self._warehouse.tables["mart_marketplace_funnel"].read()
        return serving.summarize_funnel(funnel, self._now().date(), days)

    def services(self) -> DataFrame:
        """Return the latest detector and archiver metrics."""
        return monitoring.get_latest_service_metrics(self._readings())

    def series(self, minutes: int = 30) -> DataFrame:
        """Return throughput, lag and latency time series over the last `minutes` minutes."""
        now = self._now()
        return monitoring.build_metric_series(
            self._readings(), now - timedelta(minutes=minutes), now
        )

    def reconciliation(self) -> DataFrame:
        """Return the latest reconciliation result for each topic."""
        return monitoring.get_latest_reconciliation(
            reconciliation_history(self._warehouse).read()
        )

    def headline(self) -> DataFrame:
        """Return the latest detector latency, the total error count and the unresolved mismatches."""
        return monitoring.headline(
            self._readings(), reconciliation_history(self._warehouse).read()
        )

    def _now(self) -> datetime:
        return self._as_of or times.utc_now()

    def _key(self, column: str, value: int) -> DataFrame:
        return create_local_df(self._spark, [(value,)], f"{column} bigint")

    def _risk_events(self) -> DataFrame:
        """Read the detector's risk records, using log order as the ID since a micro-batch shares one timestamp."""
        return self._detector.risk.read().withColumn(
            "risk_event_id", F.struct("kafka_ts_ms", *SOURCE_POSITION)
        )

    def _processed_in_last(self, minutes: int) -> DataFrame:
        now = self._now()
        start = times.timestamp_literal(now - timedelta(minutes=minutes))
        end = times.timestamp_literal(now)
        return self._risk_events().filter(F.col("processed_at").between(start, end))

    def _readings(self) -> DataFrame:
        return self._detector.progress.readings().unionByName(self._archiver.readings())
