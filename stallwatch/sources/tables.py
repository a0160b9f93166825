"""Parquet tables with idempotent writes, so a job can retry after a failure without duplicating or losing rows.

Each write goes to a new directory (a part), named after the batch range it covers, and is committed by a
completion marker. Nothing is modified in place, so writes are atomic for readers. Each table has a single writer.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwatch import files
from stallwatch.operators.frames import create_local_df
from stallwatch.operators.joins import lookup_join, filter_by_keys
from stallwatch.workspace import materialize

_COMPLETE_MARKER = "_COMPLETE"
_PARTS_PER_COMPACTION = 16


class _Part(NamedTuple):
    first: int
    last: int
    path: str


def _list_complete_parts(spark: SparkSession, path: str) -> list[_Part]:
    names = files.list_marked_folders(spark, path, _COMPLETE_MARKER)
    return [
        _Part(*map(int, name.split("_")[1:3]), f"{path}/{name}")
        for name in names
        if name.startswith("batches_")
    ]


def _filter_live_parts(parts: list[_Part]) -> list[_Part]:
    live_parts: list[_Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not live_parts or part.last > live_parts[-1].last:
            live_parts.append(part)
    return live_parts


def find_superseded_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the superseded part directories of all tables at or under `root`, excluding uncommitted writes."""
    if parts := _list_complete_parts(spark, root):
        live_parts = set(_filter_live_parts(parts))
        yield from (part.path for part in parts if part not in live_parts)
    else:
        for name in files.list_subfolders(spark, root):
            yield from find_superseded_folders(spark, f"{root}/{name}")


class _PartStore:
    """Manages a table's committed parts. A part supersedes any part whose batch range it covers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: set[str] = set()

    def _live(self) -> list[_Part]:
        return _filter_live_parts(_list_complete_parts(self.spark, self.path))

    def next_batch(self) -> int:
        """Return the next batch ID or version number."""
        return max((part.last + 1 for part in self._live()), default=0)

    def _add(self, first_batch_id: int, last_batch_id: int, df: DataFrame) -> str:
        path = f"{self.path}/batches_{first_batch_id}_{last_batch_id}_{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        files.write_marker(self.spark, path, _COMPLETE_MARKER)
        self._written.add(path)
        return path

    def discard_superseded(self) -> None:
        """Delete the superseded parts written by this instance. Parts from earlier runs are kept."""
        for path in self._written - {part.path for part in self._live()}:
            files.remove_own_folder(self.spark, path)
            self._written.remove(path)


class SnapshotTable(_PartStore):
    """A table that is fully replaced on each write."""

    def replace(self, df: DataFrame, min_version: int = 0) -> DataFrame:
        """Write `df` as version `min_version` or later and read it back. `df` may derive from the previous version."""
        return self.spark.read.schema(df.schema).parquet(
            self._add(0, max(min_version, self.next_batch()), df)
        )

    def location(self) -> str | None:
        """Return the path of the current version, or None if nothing has been written."""
        return next((part.path for part in self._live()), None)

    def read(self) -> DataFrame:
        """Read the current version."""
        location = self.location()
        if location is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self.spark.read.parquet(location)


class AppendTable(_PartStore):
    """A table that appends each micro-batch exactly once and supports lookups by `keys`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch unless an earlier attempt already committed it, and return the stored batch."""
        live_parts = self._live()
        if live_parts and live_parts[-1].first == batch_id == live_parts[-1].last:
            return self._read(live_parts[-1:])
        if live_parts and live_parts[-1].last >= batch_id:
            raise ValueError(
                f"{self.path} is past batch {batch_id}: it belongs to another stream checkpoint"
            )
        self._merge_small_parts(live_parts, batch_id)
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        return self._read(
            [
                _Part(
                    batch_id,
                    batch_id,
                    self._add(batch_id, batch_id, df.selectExpr(*cast_exprs)),
                )
            ]
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` as the next batch. Intended for non-streaming writers."""
        return self.write(self.next_batch(), df)

    def start_with(self, df: DataFrame) -> None:
        """Seed a new table with `df` before a stream's first batch. No-op if the table has been written to."""
        if not self._live():
            self.write(-1, df)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(part.first <= batch_id <= part.last for part in self._live())

    def has_batches(self, before: int) -> bool:
        """Return whether anything was committed prior to batch `before`."""
        return any(part.last < before for part in self._live())

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only those written prior to batch `before`, which are stable across retries of that batch.

        If `keys_of` is given, keep only the rows whose keys appear in it, materialized so the lookup runs once.
        """
        parts = [part for part in self._live() if before is None or part.last < before]
        if not parts or keys_of is None:
            return self._current(self._read(parts), len(parts))
        return self._current(
            materialize(filter_by_keys(self._read(parts), keys_of, self.keys)),
            len(parts),
        )

    def _read(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _current(self, df: DataFrame, part_count: int) -> DataFrame:
        """Hook for dropping superseded rows from the parts read. An append-only table keeps every row."""
        return df

    def _merge_small_parts(self, live_parts: list[_Part], batch_id: int) -> None:
        """Compact in tiers (every 16 batches, every 16 of those compactions, etc.) to limit write amplification."""
        last_batch_id, span = max((part.last for part in live_parts), default=-1), 1
        while last_batch_id >= 0 and last_batch_id // (
            span * _PARTS_PER_COMPACTION
        ) != batch_id // (span * _PARTS_PER_COMPACTION):
            span *= _PARTS_PER_COMPACTION
        recent_parts = [
            part
            for part in live_parts
            if part.first >= last_batch_id - last_batch_id % span
        ]
        if len(recent_parts) > 1:
            self.discard_superseded()
            compacted_df = self._current(self._read(recent_parts), len(recent_parts))
            self._add(
                recent_parts[0].first,
                recent_parts[-1].last,
                self._clustered(compacted_df),
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by key so that lookups can skip most files. A hot key is spread over several files."""
        if not self.keys:
            return df.hint("rebalance")
        return df.repartitionByRange(
            *self.keys, F.xxhash64(*df.columns)
        ).sortWithinPartitions(*self.keys)


class KeyedTable(AppendTable):
    """A table that upserts each micro-batch, replacing the existing rows for the keys it writes.

    Uses merge-on-read: a write stores only the batch's rows, and older versions are dropped on read and compaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, _written_in bigint", keys)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        return (
            super()
            .write(batch_id, df.withColumn("_written_in", F.lit(batch_id)))
            .drop("_written_in")
        )

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, keys_of).drop("_written_in")

    def _current(self, df: DataFrame, part_count: int) -> DataFrame:
        if part_count < 2:
            return df
        latest_versions = df.groupBy(*self.keys).agg(
            F.max("_written_in").alias("_written_in")
        )
        return lookup_join(df, latest_versions, [*self.keys, "_written_in"], "semi")
