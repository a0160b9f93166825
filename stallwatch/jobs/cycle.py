"""Batch cycle that rebuilds and publishes the warehouse, then reconciles it against the Kafka log."""

import logging
import time
from collections.abc import Callable
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame

from stallwatch.functions import times
from stallwatch.jobs.warehouse import ANALYTICS_SCHEMA, Build, Warehouse
from stallwatch.operators.frames import create_local_df
from stallwatch.plans import quality
from stallwatch.plans.reconciliation import get_current_cutoffs, reconcile
from stallwatch.sources.lake import Lake
from stallwatch.sources.tables import AppendTable
from stallwatch.tasks import Tasks
from stallwatch.workspace import scratch_space

RESULT_SCHEMA = """topic string, kafka_events bigint, s3_events bigint, s3_duplicates bigint, warehouse_events bigint,
    pending_events bigint, mismatch bigint, status string, run_at timestamp_ntz"""

log = logging.getLogger(__name__)


def reconciliation_history(warehouse: Warehouse) -> AppendTable:
    """Return the table of reconciliation results from all of a warehouse's batch cycles."""
    return AppendTable(
        warehouse.spark, f"{warehouse.root}/recon_results", RESULT_SCHEMA
    )


class BatchCycle:
    """Runs batch cycles for a lake and warehouse. `read_offsets` returns the archiver's current offset snapshots."""

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse,
        read_offsets: Callable[[], DataFrame],
        schema: str = ANALYTICS_SCHEMA,
    ):
        self.lake = lake
        self.warehouse = warehouse
        self.read_offsets = read_offsets
        self.schema = schema
        self.history = reconciliation_history(warehouse)
        self._published = False

    def run(self, as_of: datetime | None = None) -> DataFrame:
        """Run one cycle and return its reconciliation result, which is empty if nothing has been archived yet."""
        # Capture the cutoffs before listing the lake, so that every file they cover is included in this build.
        cutoffs = get_current_cutoffs(self.read_offsets())
        if cutoffs.filter("kafka_events > 0").isEmpty():
            log.info("nothing has been archived yet")
            return create_local_df(self.warehouse.spark, [], RESULT_SCHEMA)
        return self.run_over(self.lake.read(), cutoffs, as_of)[1]

    def run_over(
        self, lake: DataFrame, cutoffs: DataFrame, as_of: datetime | None = None
    ) -> tuple[Build, DataFrame]:
        """Build, test and publish models from the given lake rows; return the build and its reconciliation result.

        A failed model blocks only its downstream models. The next cycle retries them.
        """
        spark = self.warehouse.spark
        started_at = times.utc_now()
        # Readers of the versions superseded by the last cycle have had a full interval to finish.
        if self._published:
            self.warehouse.discard_superseded()
        self._published = False

        build = self.warehouse.try_build(lake, as_of or started_at)
        with Tasks(spark) as tasks:
            if build.keys() & quality.PRIMARY_KEYS:
                tasks.submit(self.warehouse.test, build)
            tasks.submit(self.warehouse.publish, self.schema, build)
            result = reconcile(cutoffs, lake, self._staged_messages(build, lake))
            result = self.history.append(
                result.withColumn("run_at", times.timestamp_literal(started_at))
            )
        self._published = True
        return build, result

    def _staged_messages(self, build: Build, lake: DataFrame) -> DataFrame:
        """Return this build's staged messages, falling back to a previous build, then to an empty DataFrame."""
        if "stg_cdc_events" in build:
            return build["stg_cdc_events"]
        previous_table = self.warehouse.tables["stg_cdc_events"]
        return previous_table.read() if previous_table.location() else lake.limit(0)

    def repeat(self, interval_seconds: float = 120, cycles: int | None = None) -> None:
        """Run cycles with a fixed delay, indefinitely by default. Failures are logged and the next cycle catches up."""
        for cycle_index in range(cycles) if cycles else count():
            if cycle_index:
                time.sleep(interval_seconds)
            try:
                with scratch_space(self.warehouse.spark):
                    self.run()
            except Exception:
                log.exception("batch cycle failed")
