"""Streaming job that archives every log message to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwatch import schemas
from stallwatch.operators.joins import lookup_join, materialize_for_join
from stallwatch.plans.changes import (
    summarize_messages,
    with_archive_columns,
    with_arrival_hour,
)
from stallwatch.plans.reconciliation import get_all_cutoffs, get_latest_offset_snapshot
from stallwatch.sources.lake import LAKE_PARTITION_COLUMNS, Lake, repartition_for_write
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable
from stallwatch.streaming.intake import DEAD_LETTERS_SCHEMA
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.streaming.progress import ConsumerProgress
from stallwatch.workspace import materialize


def get_archiver_progress(spark: SparkSession, root: str) -> ConsumerProgress:
    """Return the offset and metrics tracker for the archiver whose state is under `root`."""
    return ConsumerProgress(spark, root, "archiver", schemas.ARCHIVER_GROUP)


class Archiver(StreamJob):
    """Appends messages to `lake` at least once and maintains the `dead_letters` and `progress` tables.

    Malformed messages are still archived, without before/after images, so that offsets reconcile. Given the
    `offset_snapshots` of a previous archiver, the job skips the offsets that archiver already committed.
    """

    def __init__(
        self,
        source: Source,
        root: str,
        lake: Lake,
        offset_snapshots: DataFrame | None = None,
    ):
        super().__init__(source, root)
        self.lake = lake
        self.dead_letters = AppendTable(
            self.spark, f"{self.root}/dead_letters", DEAD_LETTERS_SCHEMA
        )
        self.progress = get_archiver_progress(self.spark, self.root)
        self._cutoffs = None
        if offset_snapshots is not None:
            snapshot = materialize(get_latest_offset_snapshot(offset_snapshots))
            self.progress.offsets.start_with(snapshot)
            self._cutoffs = materialize_for_join(
                get_all_cutoffs(snapshot).select(*schemas.LOG_PARTITION, "cutoff")
            )

    def heartbeat(self) -> None:
        self.progress.report_if_idle(self.log_extent())

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        offset_ranges_future = batch.tasks.submit(self.log_extent)
        if self._cutoffs is not None:
            batch_df = lookup_join(
                batch_df, self._cutoffs, schemas.LOG_PARTITION, "left"
            )
            batch_df = batch_df.filter("cutoff IS NULL OR kafka_offset >= cutoff")
        summary_future = batch.tasks.submit(materialize, summarize_messages(batch_df))
        # Shuffle only once, before parsing. Duplicates are kept because the lake's readers deduplicate anyway.
        repartitioned_df = repartition_for_write(
            with_arrival_hour(batch_df), LAKE_PARTITION_COLUMNS, schemas.POSITION
        )
        archive_df = with_archive_columns(
            repartitioned_df.filter("message_value IS NOT NULL")
        )
        self.lake.append_arranged(
            archive_df.select(*StructType.fromDDL(schemas.LAKE).names)
        )
        summary_df = summary_future.result()
        batch.write(self.dead_letters, summary_df.filter("error IS NOT NULL"))

        # Reconciliation relies on these offsets, so commit them only after the files have been written.
        processed_offsets = summary_df.withColumn(
            "kafka_offset", F.explode("offset_range")
        )
        offsets = self.progress.commit(
            processed_offsets, offset_ranges_future.result(), batch
        )
        counts = summary_df.selectExpr("events", "int(error IS NOT NULL) AS errors")
        self.progress.report(counts, offsets, batch)
