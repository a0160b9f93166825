"""Log offset snapshots that neither require a running consumer nor advance consumer offsets."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stallwatch import schemas
from stallwatch.functions import times
from stallwatch.operators.frames import union_all
from stallwatch.plans.reconciliation import build_offset_snapshot
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable


class OffsetHistory:
    """Stores offset snapshots of `log` in `table`, from which a batch cycle can derive its cutoffs."""

    def __init__(self, log: Source, path: str):
        self.log = log
        self.table = AppendTable(
            log.spark, path, f"{schemas.OFFSET_SNAPSHOTS}, pending_events bigint"
        )

    def take_reading(
        self, commits: DataFrame, groups: Iterable[str] = schemas.GROUP_TOPICS
    ) -> DataFrame:
        """Store and return a snapshot comparing current log offsets with each consumer group's latest `commits`."""
        offset_ranges = self.log.measure()
        snapshot = union_all(
            build_offset_snapshot(offset_ranges, commits, group) for group in groups
        )
        return self.table.append(
            snapshot.withColumn("taken_at", times.timestamp_literal(times.utc_now()))
        )
