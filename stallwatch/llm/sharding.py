"""Partition documents into shards balanced by byte size, using longest-processing-time (LPT) scheduling.

Groups that must be co-located are assigned, largest first, to the least loaded shard, tracked in a min-heap. Groups of
equal size are interchangeable, so scheduling needs only a histogram of group sizes: B bytes have fewer than sqrt(2B)
distinct sizes, regardless of the document count. The result is the same as assigning the groups one at a time.
"""

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.llm.frames import with_exclusive_prefix_sum
from stallwatch.operators.joins import lookup_join
from stallwatch.workspace import materialize, materialize_and_clean_up

_MEMBER_KEY = ["id_hash", "group"]
_QUOTAS_PER_BATCH = 1 << 20


def stored_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one byte for a separator."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + 1


def assign_to_least_loaded(
    heap: list[tuple[int, int]], group_size: int, num_groups: int
) -> Counter:
    """Assign equal-sized groups to the least loaded shards in a (load, shard) heap, and return the count per shard.

    Shards whose loads are within one group of each other are filled round-robin, so full rounds are assigned in bulk.
    """
    shard_counts = Counter()
    while num_groups:
        round_shards = [heappop(heap)]
        while (
            heap
            and len(round_shards) < num_groups
            and heap[0] < (round_shards[0][0] + group_size, round_shards[0][1])
        ):
            round_shards.append(heappop(heap))
        num_rounds = num_groups // len(round_shards)
        if heap:
            num_rounds = min(
                num_rounds, max((heap[0][0] - round_shards[-1][0]) // group_size, 1)
            )
        for load, shard in round_shards:
            heappush(heap, (load + num_rounds * group_size, shard))
            shard_counts[shard] += num_rounds
        num_groups -= num_rounds * len(round_shards)
    return shard_counts


def _compute_quotas(groups: DataFrame, num_shards: int) -> DataFrame:
    """For each group `size`, return the assigned shards and the group rank at which each shard's quota ends."""

    def schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        chunk_size = max(_QUOTAS_PER_BATCH // num_shards, 1)
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            assignments = [
                assign_to_least_loaded(heap, size, count)
                for size, count in zip(*chunk.to_pydict().values())
            ]
            shard_ids = pa.array(
                [list(quotas) for quotas in assignments], pa.list_(pa.int32())
            )
            end_ranks = pa.array(
                [list(accumulate(quotas.values())) for quotas in assignments],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                [chunk["size"], shard_ids, end_ranks], ["size", "takers", "ends"]
            )

    histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    return histogram.mapInArrow(
        schedule_groups, "size bigint, takers array<int>, ends array<bigint>"
    )


def _assign_slots(keyed_docs: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return the `shard` and first `slot` for each distinct member key. The input must have a `size` column."""
    members = materialize(
        keyed_docs.groupBy(*_MEMBER_KEY).agg(
            F.count("*").alias("repeats"), F.sum("size").alias("size")
        )
    )
    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("size")))

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get("ends", index + stride - 1) <= F.col("rank"), index + stride
        ).otherwise(index)

    quota_index = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(num_shards.bit_length()))]),
        F.lit(0),
        binary_search_step,
    )
    ranked_groups = lookup_join(
        with_exclusive_prefix_sum(groups, "size", ["group"], F.lit(1), "rank"),
        _compute_quotas(groups, num_shards),
        ["size"],
    )
    group_shards = ranked_groups.select(
        "group", F.get("takers", quota_index).alias("shard")
    )
    sharded_members = materialize(
        lookup_join(members, group_shards, ["group"]).withColumn(
            "lot", F.xxhash64(F.lit(seed), *_MEMBER_KEY)
        )
    )
    return with_exclusive_prefix_sum(
        sharded_members, "shard", ["lot", *_MEMBER_KEY], "repeats", "slot"
    ).select(*_MEMBER_KEY, "shard", "slot")


def with_shards(
    docs: DataFrame, num_shards: int, group: Column | str = "text", seed: int = 0
) -> DataFrame:
    """Add each row's zero-based `shard` and `slot`. Slots are consecutive within a shard and follow a seeded order.

    Rows with the same `group` share a shard, with null treated as the empty string. The shards' total `stored_size`
    differs by at most the size of the largest group. Equal-sized groups are assigned in hash order, and load ties go
    to the lowest shard. A null `doc_id` is treated as an ordinary id, and each duplicate row gets its own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = docs.select(
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(F.concat_ws("", group)).alias("group"),
        stored_size().alias("size"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    slot_assignments = materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_slots(keyed_docs, num_shards, seed)
    )
    # Numbering duplicates reuses the join's partitioning, so the texts are shuffled only once.
    duplicate_offset = (
        F.row_number().over(Window.partitionBy(*_MEMBER_KEY).orderBy(F.lit(0))) - 1
    )
    return keyed_docs.join(slot_assignments, _MEMBER_KEY).select(
        "row.*", "shard", (F.col("slot") + duplicate_offset).alias("slot")
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write the result of `with_shards` to a new Parquet table partitioned by shard, and return that table.

    Each file is sorted by slot. By default every task writes its own part of each shard, which suits small shard
    counts. Setting `rows_per_file` adds a shuffle so that each file holds a contiguous range of slots.
    """
    if rows_per_file:
        sharded_docs = sharded_docs.repartition(
            "shard", F.floor(F.col("slot") / rows_per_file)
        )
    writer = sharded_docs.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file or 0
    )
    writer.partitionBy("shard").parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
