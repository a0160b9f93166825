"""Tables updated incrementally from the risk topic. The source uses the lake schema, one risk record per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.frames import first_per_key
from stallwatch.plans import risk_records
from stallwatch.plans.staging import SOURCE_POSITION
from stallwatch.schemas import LOG_ORDER
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable, KeyedTable
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.workspace import materialize

STORED_RISK_SCHEMA = """source_partition int, source_offset bigint, listing_id bigint, seller_id bigint, risk_score double,
    flags array<string>, status string, event_ts timestamp_ntz, latency_ms bigint, is_new boolean"""

LATEST_RISK_SCHEMA = """listing_id bigint, seller_id bigint, risk_score double, flags array<string>, status string,
    source_partition int, source_offset bigint, latency_ms bigint,
    kafka_ts_ms bigint, kafka_partition int, kafka_offset bigint"""


class RiskLoader(StreamJob):
    """Appends risk records to a `table` seeded from `risk_events`, keeping the first record per scored message.

    The source must deliver in log order. Records with null fields are dropped.
    """

    in_log_order = True

    def __init__(self, source: Source, root: str, risk_events: DataFrame):
        super().__init__(source, root)
        self.table = AppendTable(
            self.spark, f"{self.root}/risk", STORED_RISK_SCHEMA, SOURCE_POSITION
        )
        initial_records = first_per_key(risk_events, SOURCE_POSITION, ["risk_event_id"])
        self.table.start_with(initial_records.withColumn("is_new", F.lit(False)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return risk_records.parse_risk_records(stream).dropna()

    def process(self, df: DataFrame, batch: Batch) -> None:
        records = materialize(first_per_key(df, SOURCE_POSITION, LOG_ORDER))
        new_records = records.join(
            self.table.read(batch.id, keys_of=records), list(SOURCE_POSITION), "anti"
        )
        batch.write(self.table, new_records.withColumn("is_new", F.lit(True)))


class LatestRisk(StreamJob):
    """Upserts each listing's latest risk record by log order, even if batches arrive out of order."""

    def __init__(self, source: Source, root: str):
        super().__init__(source, root)
        self._table = KeyedTable(
            self.spark, f"{self.root}/latest_risk", LATEST_RISK_SCHEMA, ["listing_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return risk_records.parse_risk_records(stream).drop("event_ts")

    def process(self, df: DataFrame, batch: Batch) -> None:
        records = materialize(risk_records.get_latest_per_listing(df))
        existing_records = self._table.read(batch.id, keys_of=records)
        batch.write(
            self._table,
            risk_records.get_latest_per_listing(records.unionByName(existing_records)),
        )

    def read(self) -> DataFrame:
        """Return the latest risk record for each listing."""
        return self._table.read().drop(*LOG_ORDER)
