"""Streaming job that scores every listing change in the log and publishes the resulting risk records."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallwatch import files, schemas
from stallwatch.functions import times
from stallwatch.operators.frames import last_per_key, union_all, deduplicate
from stallwatch.operators.offsets import build_offset_bitmaps
from stallwatch.plans.changes import IS_SCORED, restore_archived_changes, decode
from stallwatch.plans.risk_records import with_flags_and_score, with_message
from stallwatch.plans.staging import SOURCE_POSITION
from stallwatch.rules import Limits
from stallwatch.schemas import POSITION
from stallwatch.sources.lake import Lake
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable, KeyedTable, SnapshotTable
from stallwatch.streaming import signals
from stallwatch.streaming.intake import DEAD_LETTERS_SCHEMA, DeduplicatingDecoder
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.streaming.progress import ConsumerProgress
from stallwatch.tasks import Tasks
from stallwatch.workspace import materialize, scratch_space

RISK_RECORDS_SCHEMA = """source_partition int, source_offset bigint, listing_id bigint, seller_id bigint, op string,
    event_ts timestamp_ntz, flags array<string>, risk_score double, status string, latency_ms bigint,
    kafka_ts_ms bigint, processed_at timestamp_ntz"""

_RECOVERED_MARKER = "_RECOVERED"
# Recovered state is stored under the batch ID just before a stream's first batch.
_HISTORY_BATCH_ID = -1

# Takes a batch ID and rows with `topic`, `message_key` and `message_value`. A restart may redeliver a batch.
Publisher = Callable[[int, DataFrame], object]


class DetectorTables:
    """The tables that a detector maintains under `root` for downstream readers.

    `risk` has one record per scored message and `latest_risk` has one per listing. `velocity` tracks each seller's
    recent listings.
    """

    def __init__(self, spark: SparkSession, root: str, limits: Limits = Limits()):
        self.risk = AppendTable(spark, f"{root}/risk", RISK_RECORDS_SCHEMA)
        self.latest_risk = KeyedTable(
            spark, f"{root}/latest_risk", RISK_RECORDS_SCHEMA, ["listing_id"]
        )
        self.dead_letters = AppendTable(
            spark, f"{root}/dead_letters", DEAD_LETTERS_SCHEMA
        )
        self.outbox = AppendTable(
            spark,
            f"{root}/outbox",
            "topic string, message_key string, message_value string",
        )
        self.progress = ConsumerProgress(
            spark, root, "detector", schemas.DETECTOR_GROUP
        )
        self.velocity = signals.SellerVelocity(spark, f"{root}/state/postings", limits)


class Detector(StreamJob):
    """Consumes the CDC topics and keeps its `tables` up to date.

    Risk records are also sent to `publish` as keyed JSON (by default, to the `outbox` table), and poison messages
    to `publish_poison`, if given. Changed `limits` apply from the next batch; existing state is not rebuilt.
    """

    in_log_order = True

    def __init__(
        self,
        source: Source,
        root: str,
        benchmarks: DataFrame,
        publish: Publisher | None = None,
        publish_poison: Publisher | None = None,
        limits: Limits = Limits(),
    ):
        super().__init__(source, root)
        spark, root = self.spark, self.root
        self.limits = limits
        self.tables = DetectorTables(spark, root, limits)
        self._publish = publish or self.tables.outbox.write
        self._publish_poison = publish_poison
        self._intake = DeduplicatingDecoder(spark, root)
        self._signals = [
            signals.DuplicateText(spark, f"{root}/state/texts", limits),
            signals.DuplicatePhoto(spark, f"{root}/state/photos", limits),
            self.tables.velocity,
            signals.PriceChurn(spark, f"{root}/state/edit_windows", limits),
            signals.BenchmarkPrice(benchmarks, limits),
            signals.RollingPrice(spark, f"{root}/state/prices", limits),
            signals.SharedPhone(spark, f"{root}/state/phones"),
        ]

    def recover(self, lake: Lake) -> Self:
        """Bootstrap a new detector's state from all archived changes, without scoring them.

        The detector then skips messages that are already in the lake. The history is snapshotted first, so an
        interrupted recovery resumes from the same data. No-op once recovery has completed.
        """
        if files.exists(self.spark, f"{self.root}/history/{_RECOVERED_MARKER}"):
            return self
        if self._intake.seen.next_batch() > 0:
            raise ValueError(
                f"the detector under {self.root} has already run; recover into a new folder"
            )
        snapshot = SnapshotTable(self.spark, f"{self.root}/history")
        history = (
            snapshot.read()
            if snapshot.location()
            else snapshot.replace(self._history(lake.read()))
        )
        with scratch_space(self.spark), Tasks(self.spark) as tasks:
            batch = Batch(_HISTORY_BATCH_ID, tasks)
            batch.write(self._intake.seen, build_offset_bitmaps(history))
            for signal in self._signals:
                tasks.submit(signal.remember, history.filter(signal.reads), batch)
        files.write_marker(self.spark, snapshot.path, _RECOVERED_MARKER)
        return self

    def _history(self, lake_df: DataFrame) -> DataFrame:
        """Return the decoded seller and listing changes, plus only the log positions of interactions."""
        archived_df = lake_df.filter(
            F.col("topic").isin(schemas.SELLERS_TOPIC, schemas.LISTINGS_TOPIC)
        )
        changes = decode(
            restore_archived_changes(deduplicate(archived_df, schemas.MESSAGE_ID))
        )
        changes = changes.withColumn("batch", F.lit(_HISTORY_BATCH_ID).cast("bigint"))
        interactions = lake_df.filter(
            F.col("topic") == schemas.INTERACTIONS_TOPIC
        ).select(*schemas.MESSAGE_ID)
        return union_all(
            [
                changes.select(
                    "topic", *schemas.ARRIVAL_ORDER, *self._signal_columns()
                ),
                interactions,
            ]
        )

    def _signal_columns(self) -> list[str]:
        signal_cols = (column for signal in self._signals for column in signal.columns)
        return list(dict.fromkeys((*signals.COMMON_COLUMNS, *signal_cols)))

    def start(self, interval: str | None = None) -> StreamingQuery:
        history_dir = f"{self.root}/history"
        if files.exists(self.spark, history_dir) and not files.exists(
            self.spark, f"{history_dir}/{_RECOVERED_MARKER}"
        ):
            raise RuntimeError(
                f"the state under {self.root} is half built; finish its recovery first"
            )
        return super().start(interval)

    def heartbeat(self) -> None:
        self.tables.progress.report_if_idle(self.prepare(self.log_extent()))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("topic").isin(*schemas.CHANGE_TOPICS))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if batch_df.isEmpty():
            return
        offset_ranges_future = batch.tasks.submit(self.log_extent)
        extra_cols = [
            "source_ts_ms",
            "event_ts",
            "nvl2(error, message_value, NULL) AS message_value",
        ]
        changes = self._intake.take(
            batch_df, batch, [*self._signal_columns(), *extra_cols]
        )

        poison_messages = changes.filter("error IS NOT NULL")
        batch.write(self.tables.dead_letters, poison_messages)
        if self._publish_poison:
            dead_letters = poison_messages.selectExpr(
                f"'{schemas.DEAD_LETTER_TOPIC}' AS topic",
                "string(NULL) AS message_key",
                "message_value",
                "error",
            )
            batch.tasks.submit(self._publish_poison, batch.id, dead_letters)

        # A retried batch reuses the records that were committed first, so all outputs match the risk table.
        records = self.tables.risk.write(batch.id, self._score(changes, batch))
        batch.write(
            self.tables.latest_risk,
            last_per_key(records, ["listing_id"], ["kafka_ts_ms", *SOURCE_POSITION]),
        )
        batch.tasks.submit(self._publish, batch.id, with_message(records))

        counts = changes.selectExpr(
            "int(error IS NULL) AS events", "int(error IS NOT NULL) AS errors"
        )
        # Exclude CDC snapshot reads: their old commit timestamps don't reflect the detector's latency.
        latencies = records.filter("op != 'r'").select("latency_ms")
        offsets = self.tables.progress.commit(
            batch_df, self.prepare(offset_ranges_future.result()), batch
        )
        self.tables.progress.report(counts, offsets, batch, latencies)

    def _score(self, changes: DataFrame, batch: Batch) -> DataFrame:
        def evaluate_signal(signal: signals.Signal) -> DataFrame:
            signal_df = signal.observe(changes.filter(signal.reads), batch)
            return materialize(
                signal_df.selectExpr(*POSITION, f"{signal.flag} AS flag").filter(
                    "flag IS NOT NULL"
                )
            )

        futures = [
            batch.tasks.submit(evaluate_signal, signal) for signal in self._signals
        ]
        flags_df = union_all(future.result() for future in futures)
        now = times.utc_now()
        return (
            with_flags_and_score(
                changes.filter(IS_SCORED), flags_df, POSITION, self.limits
            )
            .withColumnsRenamed(dict(zip(POSITION, SOURCE_POSITION)))
            .withColumn("processed_at", times.timestamp_literal(now))
            .withColumn(
                "latency_ms",
                F.try_subtract(F.lit(times.to_epoch_ms(now)), "source_ts_ms"),
            )
        )
