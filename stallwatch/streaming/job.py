"""Base classes for streaming jobs: the query lifecycle and per-batch table reads and writes.

Spark commits a batch to the checkpoint only after all of its writes have finished, and replays an uncommitted
batch on restart. Replays are idempotent: state is read as of the start of the batch, and each table accepts a
given batch only once. No job uses a watermark, so late data is never dropped.
"""

import json
import time
from concurrent.futures import Future
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallwatch.plans.monitoring import METRICS_WINDOW_SECONDS
from stallwatch.sources.log import Source
from stallwatch.sources.tables import AppendTable
from stallwatch.tasks import Tasks
from stallwatch.workspace import materialize, scratch_space


class Batch:
    """Execution context for a single micro-batch attempt."""

    def __init__(self, batch_id: int, tasks: Tasks):
        self.id, self.tasks = batch_id, tasks
        self._started = time.monotonic()

    def write(self, table: AppendTable, df: DataFrame) -> Future:
        """Write `df` to `table` asynchronously. The batch does not complete until the write finishes."""
        return self.tasks.submit(table.write, self.id, df)

    def seconds(self) -> float:
        """Return the seconds elapsed since this attempt started."""
        return time.monotonic() - self._started


class StreamJob:
    """A streaming job that reads `source` and stores its checkpoint and all of its tables under `root`."""

    output_mode = "append"
    # Whether the result depends on the order of messages across log partitions.
    in_log_order = False

    def __init__(self, source: Source, root: str):
        self.spark = source.spark
        self.source = source
        self.root = root.rstrip("/")
        self._query: StreamingQuery | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    def process(self, df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of the prepared stream."""
        raise NotImplementedError

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every `interval` (e.g. "30 seconds") or with `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self._query = (
            self.prepare(self.source.stream(self.in_log_order))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._attempt)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        return self._query

    def heartbeat(self) -> None:
        """Report liveness. A no-op unless overridden."""

    def keep_running(
        self, interval: str, heartbeat_seconds: float = METRICS_WINDOW_SECONDS
    ) -> None:
        """Run a batch every `interval` and call `heartbeat` periodically until the query stops or fails."""
        query = self.start(interval)
        try:
            while not query.awaitTermination(
                heartbeat_seconds - time.time() % heartbeat_seconds + 0.001
            ):
                self.heartbeat()
        finally:
            query.stop()

    def drain(self) -> Self:
        """Process all data currently available in the source, then stop."""
        for _ in self.source.deliveries():
            self.start().awaitTermination()
        return self

    def log_extent(self) -> DataFrame:
        """Return the offset range of each source log partition, for measuring consumer lag."""
        progress = self._query.lastProgress if self._query else None
        return self.source.extent(json.loads(progress.json) if progress else None)

    def _attempt(self, df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark), Tasks(self.spark) as tasks:
            self.process(
                materialize(df) if self.source.remote else df, Batch(batch_id, tasks)
            )
