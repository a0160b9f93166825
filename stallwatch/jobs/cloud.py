"""Ingest cloud deliveries into storage partitioned by the hour they were received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import files
from stallwatch.plans import cloud
from stallwatch.sources.lake import (
    append_by_hour,
    repartition_for_write,
    read_partitioned,
)
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.tasks import Tasks
from stallwatch.workspace import materialize

_PARTITION_COLUMNS = ("dt", "hour")


class HourlyRecordStore:
    """Stores delivered records in `dt=/hour=` partitions. Writes are idempotent, so deliveries can be reprocessed."""

    def __init__(self, spark: SparkSession, path: str, schema: str, kind: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.kind = kind

    def read(self) -> DataFrame:
        """Read all stored records."""
        return read_partitioned(self.spark, self.path, self.schema, self.kind)

    def add(self, records_df: DataFrame) -> None:
        """Append the records that aren't stored yet, scanning only the partitions in their date range."""
        if files.exists(self.spark, self.path):
            min_date, max_date = records_df.agg(F.min("dt"), F.max("dt")).first()
            existing_df = self.read().filter(F.col("dt").between(min_date, max_date))
            records_df = materialize(
                records_df.join(existing_df, list(cloud.RECORD_ID), "anti")
            )
        repartitioned_df = repartition_for_write(
            records_df, _PARTITION_COLUMNS, cloud.RECORD_ID
        )
        append_by_hour(
            repartitioned_df, self.path, _PARTITION_COLUMNS, cloud.RECORD_ID, self.kind
        )


class CloudStore:
    """Stores cloud ingestion output under `root`: `raw` changes as Parquet and price `alerts` as JSON Lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = HourlyRecordStore(
            spark, f"{root}/raw/listings", cloud.RAW_SCHEMA, "parquet"
        )
        self.alerts = HourlyRecordStore(
            spark, f"{root}/risk", cloud.ALERT_SCHEMA, "json"
        )

    def ingest(
        self, deliveries_df: DataFrame, benchmarks: DataFrame, token: str
    ) -> DataFrame:
        """Store the changes and alerts from accepted deliveries, and return a receipt for every delivery."""
        parsed_df = materialize(cloud.parse_deliveries(deliveries_df, token))
        with Tasks(self.spark) as tasks:
            tasks.submit(self.raw.add, cloud.to_raw_rows(parsed_df))
            alerts_df = materialize(
                cloud.detect_price_alerts(cloud.to_raw_rows(parsed_df), benchmarks)
            )
            self.alerts.add(alerts_df)
        return cloud.receipts(parsed_df, alerts_df)


class CloudConsumer(StreamJob):
    """Ingests a stream of deliveries into the `store` under `root` and appends their receipts to `receipts`."""

    def __init__(self, source: Source, root: str, benchmarks: DataFrame, token: str):
        super().__init__(source, root)
        self.store = CloudStore(self.spark, self.root)
        self.receipts = AppendTable(
            self.spark, f"{self.root}/receipts", cloud.RECEIPT_SCHEMA
        )
        self._benchmarks, self._token = benchmarks, token

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.write(
            self.receipts, self.store.ingest(batch_df, self._benchmarks, self._token)
        )
