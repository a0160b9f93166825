"""Skew-tolerant window operations (running sums, as-of lookups, lag/lead) that split hot keys across tasks.

A plain window sorts all rows of a key in one task. A `Timeline` samples the rows to detect hot keys and
range-partitions them into consecutive blocks. Each block is scanned independently, then combined with a summary
of the preceding blocks. Other keys use a single block, and without hot keys the plan is a plain window.
Results never depend on the block boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallwatch.operators.joins import lookup_join
from stallwatch.session import get_setting, get_shuffle_partitions
from stallwatch.workspace import materialize

BLOCK_COLUMN = "_block"
COLD_BLOCK = 0

_SAMPLES_PER_TASK = 16
_MIN_SAMPLES = 128
_MAX_SAMPLES = 32_768
_HOT_KEY_SAMPLE_THRESHOLD = 3

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class Timeline:
    """A window partitioned by `keys` and sorted by `order`: non-null integer columns that uniquely order a key's rows.

    The constructor runs a sampling job over `df`. The methods accept any DataFrame with the same key and order
    columns. They read it twice if a key is hot, so pass one that is cheap to recompute or materialized by `settled`.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._point = F.array(
            F.xxhash64(*keys), *(F.col(column).cast("bigint") for column in order)
        )
        sample = self._sample(df)
        key_counts = Counter(sort_key[0] for sort_key in sample)
        self._hot = {
            key
            for key, count in key_counts.items()
            if count >= _HOT_KEY_SAMPLE_THRESHOLD
        }
        # A boundary containing only the key hash sorts before all of that key's rows, so each hot key starts a new block.
        self._cuts = sorted(
            [[key] for key in self._hot]
            + [sort_key for sort_key in sample if sort_key[0] in self._hot]
        )

    def _sample(self, df: DataFrame) -> list[list[int]]:
        spark = df.sparkSession
        sample_size = min(
            max(_SAMPLES_PER_TASK * get_shuffle_partitions(spark), _MIN_SAMPLES),
            _MAX_SAMPLES,
        )
        row_hash = F.xxhash64(*self.order, *self.keys)
        sampled = df.filter(row_hash % get_setting(spark, "blockRows") == 0).select(
            row_hash.alias("lot"), self._point.alias("point")
        )
        return (
            sampled.orderBy("lot")
            .limit(sample_size)
            .agg(F.collect_set("point"))
            .first()[0]
        )

    @property
    def block_count(self) -> int:
        """The total number of blocks across all hot keys, or 0 if no key is hot."""
        return len(self._cuts)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot, and therefore split into blocks."""
        hashes = ", ".join(f"{key}L" for key in self._hot)
        return (
            F.expr(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")
            if self._hot
            else F.lit(False)
        )

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN`: 1 to `block_count` in sort order for hot keys, and `COLD_BLOCK` for all other keys."""
        if not self._cuts:
            return df.withColumn(BLOCK_COLUMN, F.lit(COLD_BLOCK))
        boundaries = F.from_json(F.lit(json.dumps(self._cuts)), "array<array<bigint>>")
        strides = [
            1 << power for power in reversed(range(len(self._cuts).bit_length()))
        ]

        def binary_search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= self._point, index + stride
            ).otherwise(index)

        block_id = F.aggregate(F.lit(strides), F.lit(0), binary_search_step)
        return df.withColumn(
            BLOCK_COLUMN, F.when(self.is_hot(), block_id).otherwise(COLD_BLOCK)
        )

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize `df` if any key is hot, since the next scan would otherwise compute it twice."""
        return materialize(df) if self._cuts else df

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the sum of each non-null value over the key's rows up to and including the current row."""
        return self._sums(df, values, _CUMULATIVE_FRAME)

    def total(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the sum of each non-null value over all rows of the key."""
        return self._sums(df, values, _UNBOUNDED_FRAME)

    def latest(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's last non-null value at or before the current row (an as-of lookup)."""
        return self._nearest(df, values, _CUMULATIVE_FRAME, F.asc)

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's last non-null value before the current row."""
        return self._nearest(df, values, _PRECEDING_FRAME, F.asc)

    def following(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's first non-null value after the current row."""
        return self._nearest(df, values, _PRECEDING_FRAME, F.desc)

    def _sums(
        self, df: DataFrame, values: dict[str, Column], frame: tuple[int, int]
    ) -> DataFrame:
        def combine(block_sum: Column, carried_sum: Column) -> Column:
            return F.coalesce(
                carried_sum if frame == _UNBOUNDED_FRAME else block_sum + carried_sum,
                block_sum,
            )

        return self._scan(df, values, frame, F.asc, F.sum, F.sum, combine)

    def _nearest(
        self,
        df: DataFrame,
        values: dict[str, Column],
        frame: tuple[int, int],
        direction,
    ) -> DataFrame:
        def summarize_block(value: Column) -> Column:
            agg_func = F.max_by if direction is F.asc else F.min_by
            return agg_func(value, F.when(value.isNotNull(), F.struct(*self.order)))

        def get_last_non_null(value: Column) -> Column:
            return F.last(value, ignorenulls=True)

        return self._scan(
            df, values, frame, direction, get_last_non_null, summarize_block, F.coalesce
        )

    def _scan(
        self,
        df: DataFrame,
        values: dict[str, Column],
        frame: tuple[int, int],
        direction: Callable[[str], Column],
        window_func: Callable[[Column], Column],
        summarize_block: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Apply `window_func` within each block and across the block summaries, then `combine` the two results."""

        def build_window(
            partition_by: list[str], order: list[str], bounds: tuple[int, int]
        ) -> WindowSpec:
            return (
                Window.partitionBy(*partition_by)
                .orderBy(*map(direction, order))
                .rowsBetween(*bounds)
            )

        if not self._cuts:
            key_window = build_window(self.keys, self.order, frame)
            return df.withColumns(
                {
                    name: window_func(value).over(key_window)
                    for name, value in values.items()
                }
            )

        block_keys = [*self.keys, BLOCK_COLUMN]
        carry_columns = {name: f"_carried_{name}" for name in values}
        cross_block_window = build_window(
            self.keys,
            [BLOCK_COLUMN],
            _UNBOUNDED_FRAME if frame == _UNBOUNDED_FRAME else _CUMULATIVE_FRAME,
        )
        # In an as-of join only one side of the union has values, so this filter avoids scanning the other side.
        has_value = reduce(or_, (value.isNotNull() for value in values.values()))
        summaries = (
            self.with_blocks(df.filter(self.is_hot() & has_value))
            .groupBy(*block_keys)
            .agg(
                *(
                    summarize_block(value).alias(carry_columns[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    column: window_func(F.col(column)).over(cross_block_window)
                    for column in carry_columns.values()
                }
            )
        )
        if frame != _UNBOUNDED_FRAME:
            summaries = self._handed_on(summaries, direction)
        block_window = build_window(block_keys, self.order, frame)
        partial_results = self.with_blocks(df).withColumns(
            {name: window_func(v).over(block_window) for name, v in values.items()}
        )
        # Safe to broadcast: there is one summary per block, and the sample size limit bounds the number of blocks.
        return (
            lookup_join(partial_results, F.broadcast(summaries), block_keys, "left")
            .withColumns(
                {
                    name: combine(F.col(name), F.col(column))
                    for name, column in carry_columns.items()
                }
            )
            .drop(BLOCK_COLUMN, *carry_columns.values())
        )

    def _handed_on(
        self, summaries: DataFrame, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Propagate each summary to the key's subsequent blocks, up to and including the next with its own summary."""
        boundaries = list(enumerate(self._cuts, 1))
        last_block_by_key = {
            boundary[0]: block_id
            for block_id, boundary in (
                boundaries if direction is F.asc else reversed(boundaries)
            )
        }
        last_block_lookup = F.from_json(
            F.lit(
                json.dumps([last_block_by_key[boundary[0]] for boundary in self._cuts])
            ),
            "array<int>",
        )
        next_block = F.lead(BLOCK_COLUMN).over(
            Window.partitionBy(*self.keys).orderBy(direction(BLOCK_COLUMN))
        )
        summary_ranges = summaries.withColumn(
            "_until",
            F.coalesce(
                next_block, F.element_at(last_block_lookup, F.col(BLOCK_COLUMN))
            ),
        )
        target_blocks = F.array_remove(
            F.sequence(BLOCK_COLUMN, "_until"), F.col(BLOCK_COLUMN)
        )
        return summary_ranges.withColumn(BLOCK_COLUMN, F.explode(target_blocks)).drop(
            "_until"
        )
