"""Streaming sources: Kafka topics, a directory of Parquet files, or a stored log replayed in its original order."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import files, schemas
from stallwatch.operators.frames import create_local_df
from stallwatch.session import get_setting

OFFSET_RANGE_SCHEMA = (
    "topic string, kafka_partition int, low_offset bigint, high_offset bigint"
)

_CONSUMED_MARKER = "_CONSUMED"
_MAX_TIMESTAMP_MS = 2**63 - 1


class Source:
    """Base class for the input of a streaming job."""

    spark: SparkSession
    # Whether re-reading a micro-batch would fetch all of it again from an external system.
    remote = False

    def stream(self, in_log_order: bool = False) -> DataFrame:
        """Return a streaming DataFrame that starts at the earliest record.

        Rate limiting a backlog by files or offset counts would let one partition run ahead of another, so with
        `in_log_order` each micro-batch reads everything delivered so far.
        """
        raise NotImplementedError

    def deliveries(self) -> Iterator[None]:
        """Yield whenever more rows become available to `stream`, until all existing rows have been delivered."""
        yield

    def extent(self, progress: dict | None) -> DataFrame:
        """Return each partition's first and next offset (`OFFSET_RANGE_SCHEMA`), given the query's last progress."""
        raise NotImplementedError

    def measure(self) -> DataFrame:
        """Fetch the current offset ranges (see `extent`) directly from the log, independent of any consumer."""
        return self.extent(None)


class KafkaSource(Source):
    """Reads Kafka topics as `schemas.MESSAGES`. Requires the spark-sql-kafka package on the classpath."""

    remote = True

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topics: Sequence[str],
        max_batch_messages: int = 50_000_000,
    ):
        self.spark = spark
        self._batch_messages = max_batch_messages
        self.options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    def stream(self, in_log_order: bool = False) -> DataFrame:
        rate_limit = (
            {} if in_log_order else {"maxOffsetsPerTrigger": self._batch_messages}
        )
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.options, **rate_limit)
            .load()
        )

    def measure(self) -> DataFrame:
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
        config = {
            name.removeprefix("kafka."): value
            for name, value in self.options.items()
            if "kafka." in name
        }
        config |= {"key.deserializer": deserializer, "value.deserializer": deserializer}
        with closing(kafka.clients.consumer.KafkaConsumer(config)) as consumer:
            metadata = (
                info
                for topic in self.options["subscribe"].split(",")
                for info in consumer.partitionsFor(topic)
            )
            partitions = [
                kafka.common.TopicPartition(info.topic(), info.partition())
                for info in metadata
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            rows = [
                (tp.topic(), tp.partition(), start_offsets[tp], end_offsets[tp])
                for tp in partitions
            ]
        return create_local_df(self.spark, rows, OFFSET_RANGE_SCHEMA)

    def extent(self, progress: dict | None) -> DataFrame:
        latest_offsets = (
            progress["sources"][0].get("latestOffset") if progress else None
        ) or {}
        rows = [
            (topic, int(partition), None, end)
            for topic, offsets in latest_offsets.items()
            for partition, end in offsets.items()
        ]
        return create_local_df(self.spark, rows, OFFSET_RANGE_SCHEMA)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `schemas.MESSAGES`."""
    return records.selectExpr(
        "topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "unix_millis(timestamp) AS kafka_ts_ms",
        "CAST(key AS string) AS message_key",
        "CAST(value AS string) AS message_value",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert keyed messages to rows for Spark's Kafka sink. An `error` column, if present, becomes a header."""
    columns = ["topic", "message_key AS key", "message_value AS value"]
    if "error" in messages.columns:
        columns.append(
            "array(struct('error' AS key, CAST(error AS binary) AS value)) AS headers"
        )
    return messages.selectExpr(*columns)


def send_to_kafka(servers: str, batch_id: int, messages: DataFrame) -> None:
    """Produce a batch of keyed messages to their topics. Delivery is at-least-once: a retried batch is sent again."""
    to_kafka_records(messages).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save()


class FileSource(Source):
    """Streams a single Parquet file, or a directory where new files keep arriving."""

    def __init__(self, spark: SparkSession, path: str, schema: str = schemas.MESSAGES):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.batch_bytes = (
            get_setting(spark, "batchBytesPerCore")
            * spark.sparkContext.defaultParallelism
        )
        self._extent, self._measured_bytes = [], 0

    def stream(self, in_log_order: bool = False) -> DataFrame:
        rate_limit = {} if in_log_order else {"maxBytesPerTrigger": self.batch_bytes}
        return self._stream_of(self.path, **rate_limit)

    def extent(self, progress: dict | None) -> DataFrame:
        stored_bytes = self._stored_bytes()
        if stored_bytes != self._measured_bytes:
            by_partition = self._rows().groupBy(*schemas.LOG_PARTITION)
            # Collects just one row per log partition, and is recomputed only when new files have arrived.
            self._extent = by_partition.agg(
                F.min("kafka_offset"), F.max("kafka_offset") + 1
            ).collect()
            self._measured_bytes = stored_bytes
        return create_local_df(self.spark, self._extent, OFFSET_RANGE_SCHEMA)

    def _stored_bytes(self) -> int:
        # Skip hidden entries: they belong to in-progress writes and may disappear during the listing.
        visible_glob = "" if files.is_file(self.spark, self.path) else "/[^_.]*"
        return files.size(self.spark, files.escape_glob(self.path) + visible_glob)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _stream_of(self, path: str, **options) -> DataFrame:
        if files.is_file(self.spark, path):
            # Spark's file stream source accepts a directory or a glob, but not the path of a single file.
            parent, name = path.rsplit("/", 1)
            path = f"{files.escape_glob(parent)}/{{{files.escape_glob(name)}}}"
        return (
            self.spark.readStream.schema(self.schema).options(**options).parquet(path)
        )


def _find_slice_end(slice_ends: Sequence[int]) -> Column:
    """Build a binary search expression for the first of the sorted `slice_ends` at or after `kafka_ts_ms`."""
    if len(slice_ends) == 1:
        return F.lit(slice_ends[0]).cast("bigint")
    left = slice_ends[: len(slice_ends) // 2]
    right = slice_ends[len(slice_ends) // 2 :]
    return F.when(F.col("kafka_ts_ms") <= left[-1], _find_slice_end(left)).otherwise(
        _find_slice_end(right)
    )


class Replay(FileSource):
    """Replays a stored log, optionally filtered to `topics`, in `kafka_ts_ms` order regardless of file layout.

    A log that fits in one micro-batch is streamed in place. A larger one is split into time slices in a single pass,
    and the slices are moved into `inbox` one at a time on demand. Messages with equal timestamps share a slice. When
    restarted with the same inbox, the replay resumes from the first unconsumed slice, as a broker would.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inbox: str,
        schema: str = schemas.MESSAGES,
        slices: int | None = None,
        topics: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.inbox = inbox.rstrip("/")
        self._subscribed = F.col("topic").isin(*topics) if topics else F.lit(True)
        self.slices = slices or math.ceil(self._stored_bytes() / self.batch_bytes)
        self._in_place = self.slices <= 1 and not files.exists(spark, self.inbox)

    def stream(self, in_log_order: bool = False) -> DataFrame:
        if self._in_place:
            return self._stream_of(self.path).filter(self._subscribed)
        files.make_folder(self.spark, self.inbox)
        return self._stream_of(self.inbox, recursiveFileLookup=True)

    def deliveries(self) -> Iterator[None]:
        if self._in_place:
            yield
            return
        consumed_end = self._last_end(_CONSUMED_MARKER)
        delivered_end = self._last_end("*")
        pending_ends = sorted(
            {delivered_end, *(end for end in self._slice_ends() if end > delivered_end)}
            - {consumed_end}
        )
        if not pending_ends:
            return
        staging_dir = f"{self.inbox}-cut-{uuid.uuid4().hex[:8]}"
        unconsumed_df = self._rows().filter(F.col("kafka_ts_ms") > consumed_end)
        unconsumed_df.withColumn(
            "until", _find_slice_end(pending_ends)
        ).write.partitionBy("until").parquet(staging_dir)
        files.make_folder(self.spark, self.inbox)
        for end in pending_ends:
            slice_dir = f"{self.inbox}/until_{end}_{uuid.uuid4().hex[:8]}"
            files.make_folder(self.spark, f"{staging_dir}/until={end}")
            files.move_own_folder(self.spark, f"{staging_dir}/until={end}", slice_dir)
            yield
            files.write_marker(self.spark, slice_dir, _CONSUMED_MARKER)
        files.remove_own_folder(self.spark, staging_dir)

    def _rows(self) -> DataFrame:
        return super()._rows().filter(self._subscribed)

    def _last_end(self, marker: str) -> int:
        names = files.list_marked_folders(self.spark, self.inbox, marker)
        return max(
            (int(name.split("_")[1]) for name in names), default=-_MAX_TIMESTAMP_MS
        )

    def _slice_ends(self) -> list[int]:
        quantiles = [i / self.slices for i in range(1, self.slices)]
        boundaries = (
            self._rows().agg(F.percentile_approx("kafka_ts_ms", quantiles)).first()[0]
            if quantiles
            else None
        )
        return sorted({*(boundaries or []), _MAX_TIMESTAMP_MS})
