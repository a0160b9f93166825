"""Deduplication of log messages, so that a job processes each one once even if it is redelivered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators import offsets
from stallwatch.plans.changes import decode, deduplicate_messages
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.workspace import materialize

DEAD_LETTERS_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, message_value string, error string"


class DeduplicatingDecoder:
    """Decodes change messages and deduplicates them across batches, tracking processed offsets in bitmaps."""

    def __init__(self, spark: SparkSession, root: str):
        self.seen = AppendTable(
            spark, f"{root}/seen_offsets", offsets.BITMAP_SCHEMA, offsets.BITMAP_KEY
        )

    def take(
        self,
        messages: DataFrame,
        batch: Batch,
        columns: Sequence[str],
        condition: str = "true",
    ) -> DataFrame:
        """Decode `messages` once and return the topic, `ARRIVAL_ORDER` and `columns` of new changes matching `condition`."""
        # Decoding is the expensive step and micro-batches are sized to the cluster, so use one partition per core.
        deduplicated = deduplicate_messages(
            messages, messages.sparkSession.sparkContext.defaultParallelism
        )
        changes = (
            decode(deduplicated)
            .filter(condition)
            .withColumn("batch", F.lit(batch.id).cast("bigint"))
        )
        return self.unseen(
            changes.selectExpr(
                *dict.fromkeys(("topic", *schemas.ARRIVAL_ORDER, *columns))
            ),
            batch,
        )

    def unseen(self, deduplicated: DataFrame, batch: Batch) -> DataFrame:
        """Record the offsets of `deduplicated` messages (raw or decoded) and drop those seen in earlier batches."""
        deduplicated = materialize(deduplicated)
        bitmaps = offsets.build_offset_bitmaps(deduplicated)
        batch.write(self.seen, bitmaps)
        return offsets.exclude_offsets(
            deduplicated, self.seen.read(batch.id, keys_of=bitmaps)
        )


class PoisonMessageFilter(StreamJob):
    """Routes malformed change messages to `dead_letters` and the rest to `valid` for downstream consumers."""

    def __init__(self, source: Source, root: str):
        super().__init__(source, root)
        self._intake = DeduplicatingDecoder(self.spark, self.root)
        self.dead_letters = AppendTable(
            self.spark, f"{self.root}/dead_letters", DEAD_LETTERS_SCHEMA
        )
        self.valid = AppendTable(
            self.spark, f"{self.root}/valid_messages", schemas.MESSAGES
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        changes = self._intake.take(
            df, batch, ["message_key", "message_value", "error"]
        )
        batch.write(self.dead_letters, changes.filter("error IS NOT NULL"))
        batch.write(self.valid, changes.filter("error IS NULL"))
