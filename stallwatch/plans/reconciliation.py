"""Reconciliation checks that detect message loss between Kafka, the lake and the warehouse.

The archiver commits an offset only after storing the message, so every retained offset below a committed
one must be in the lake. Counting only below that cutoff keeps in-flight messages from affecting the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions import times
from stallwatch.operators import offsets
from stallwatch.operators.frames import sum_columns, union_all
from stallwatch.operators.joins import broadcast_if_small, lookup_join
from stallwatch.operators.timeline import Timeline
from stallwatch.schemas import LOG_PARTITION, POSITION
from stallwatch.workspace import materialize

# A consumer that never committed, or fell behind retention, resumes from the earliest retained offset.
_RESUME_OFFSET = "greatest(committed_offset, low_offset)"


def _reconciliation_status(discrepancy_col: str) -> Column:
    return F.expr(f"if({discrepancy_col} = 0, 'OK', 'MISMATCH')")


def get_all_cutoffs(
    offset_snapshots: DataFrame, group: str = schemas.ARCHIVER_GROUP
) -> DataFrame:
    """Return the consumed offset range [`low_offset`, `cutoff`) for each snapshot and Kafka partition."""
    return offset_snapshots.filter(F.col("consumer_group") == group).selectExpr(
        "taken_at",
        *LOG_PARTITION,
        "low_offset",
        f"{_RESUME_OFFSET} AS cutoff",
        f"{_RESUME_OFFSET} - low_offset AS kafka_events",
        f"high_offset - {_RESUME_OFFSET} AS pending_events",
    )


def get_latest_offset_snapshot(
    offset_snapshots: DataFrame, group: str = schemas.ARCHIVER_GROUP
) -> DataFrame:
    """Return a consumer group's latest offset snapshot, with one row per Kafka partition."""
    group_snapshots = offset_snapshots.filter(F.col("consumer_group") == group)
    return group_snapshots.filter(
        F.col("taken_at") == group_snapshots.select(F.max("taken_at")).scalar()
    )


def get_current_cutoffs(offset_snapshots: DataFrame) -> DataFrame:
    """Return the cutoffs of the archiver's latest snapshot, materialized so later snapshots can't change them."""
    return broadcast_if_small(
        get_all_cutoffs(get_latest_offset_snapshot(offset_snapshots))
    )


def build_offset_snapshot(
    offset_bounds: DataFrame, commits: DataFrame, group: str
) -> DataFrame:
    """Build a snapshot of a consumer group's offsets and `pending_events` for each partition of its topics.

    Only the committed offset comes from the group's latest snapshot in `commits`. The low and high offsets
    come from `offset_bounds`, so a stopped consumer shows increasing lag.
    """
    committed = get_latest_offset_snapshot(commits, group).select(
        *LOG_PARTITION, "committed_offset"
    )
    partitions = offset_bounds.filter(F.col("topic").isin(*schemas.GROUP_TOPICS[group]))
    partition_offsets = partitions.join(committed, list(LOG_PARTITION), "left")
    return partition_offsets.withColumn("consumer_group", F.lit(group)).selectExpr(
        "consumer_group",
        *LOG_PARTITION,
        "low_offset",
        f"{_RESUME_OFFSET} AS committed_offset",
        "high_offset",
        f"high_offset - {_RESUME_OFFSET} AS pending_events",
    )


def with_oldest_pending(snapshot: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the broker timestamp of the oldest pending message to a `build_offset_snapshot` result."""
    keys = ["consumer_group", *LOG_PARTITION]
    pending = lookup_join(messages, broadcast_if_small(snapshot), LOG_PARTITION).filter(
        "kafka_offset >= committed_offset"
    )
    oldest = pending.groupBy(*keys).agg(
        times.from_epoch_ms(F.min("kafka_ts_ms")).alias("oldest_pending_ts")
    )
    return snapshot.join(oldest, keys, "left")


def filter_below_cutoff(messages: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Filter messages to the offset ranges [`low_offset`, `cutoff`) of a single snapshot's `cutoffs`."""
    with_cutoffs = lookup_join(messages, cutoffs, LOG_PARTITION)
    return with_cutoffs.filter(
        "kafka_offset >= low_offset AND kafka_offset < cutoff"
    ).select(*messages.columns)


def reconcile(
    cutoffs: DataFrame, lake: DataFrame, stg_cdc_events: DataFrame
) -> DataFrame:
    """Compare per-topic message counts in Kafka, the lake and the warehouse below a single snapshot's `cutoffs`."""
    lake_counts = offsets.build_offset_bitmaps(
        filter_below_cutoff(lake, cutoffs)
    ).selectExpr(
        "topic",
        "bigint(bit_count(bits)) AS s3_events",
        "rows - bit_count(bits) AS s3_duplicates",
    )
    warehouse_counts = filter_below_cutoff(stg_cdc_events, cutoffs).selectExpr(
        "topic", "1L AS warehouse_events"
    )
    return (
        union_all(
            [
                cutoffs.select("topic", "kafka_events", "pending_events"),
                lake_counts,
                warehouse_counts,
            ]
        )
        .groupBy("topic")
        .agg(
            *sum_columns(
                "kafka_events",
                "s3_events",
                "s3_duplicates",
                "warehouse_events",
                "pending_events",
            )
        )
        .withColumn(
            "mismatch",
            F.expr("abs(kafka_events - s3_events) + abs(s3_events - warehouse_events)"),
        )
        .withColumn("status", _reconciliation_status("mismatch"))
    )


def reconcile_history(cutoffs: DataFrame, lake: DataFrame) -> DataFrame:
    """Reconcile the lake against all snapshots in `cutoffs` in a single pass.

    Uses prefix sums: a range's count is the running count of lake offsets at its end minus that at its start.
    """
    lake_offsets = lake.groupBy(*schemas.MESSAGE_ID).agg(
        F.expr("1 AS present"), F.expr("count(*) - 1 AS copies")
    )
    range_bounds = cutoffs.selectExpr(
        "taken_at",
        *LOG_PARTITION,
        "stack(2, cutoff, 1, low_offset, -1) AS (kafka_offset, sign)",
        "0 AS present",
        "0L AS copies",
    )
    timeline = Timeline(
        lake.withColumn("present", F.lit(1)), LOG_PARTITION, ["kafka_offset", "present"]
    )
    prefix_sums = timeline.running_sum(
        timeline.settled(union_all([lake_offsets, range_bounds])),
        messages_below=F.col("present"),
        copies_below=F.col("copies"),
    )
    lake_counts = prefix_sums.filter("present = 0").selectExpr(
        "taken_at",
        "topic",
        "sign * messages_below AS s3_events",
        "sign * copies_below AS s3_duplicates",
    )
    return (
        union_all(
            [
                cutoffs.select("taken_at", "topic", "kafka_events", "pending_events"),
                lake_counts,
            ]
        )
        .groupBy("taken_at", "topic")
        .agg(
            *sum_columns("kafka_events", "s3_events", "s3_duplicates", "pending_events")
        )
        .withColumn("missing_events", F.expr("kafka_events - s3_events"))
        .withColumn("status", _reconciliation_status("missing_events"))
    )


def find_missing_ranges(cutoffs: DataFrame, lake: DataFrame) -> DataFrame:
    """Find the contiguous offset ranges missing from the lake below a single snapshot's `cutoffs`.

    Each stored offset toggles its own bit and the next one, and each cutoff range toggles the bits at its bounds.
    The bits still set after the XOR mark gap boundaries, so only those offsets need sorting.
    """
    lake_bits = offsets.build_offset_bitmaps(
        filter_below_cutoff(lake, cutoffs)
    ).selectExpr(
        *LOG_PARTITION,
        "stack(2, word, bits ^ shiftleft(bits, 1), word + 1, shiftrightunsigned(bits, 63)) AS (word, bits)",
    )
    range_bound_bits = cutoffs.selectExpr(
        *LOG_PARTITION, "explode(array(low_offset, cutoff)) AS edge"
    ).select(
        *LOG_PARTITION,
        offsets.offset_word_index("edge").alias("word"),
        offsets.offset_bitmask("edge").alias("bits"),
    )
    gap_bounds = materialize(
        lake_bits.unionByName(range_bound_bits)
        .groupBy(*offsets.BITMAP_KEY)
        .agg(F.bit_xor("bits").alias("bits"))
        .filter("bits != 0")
        .selectExpr(
            *offsets.BITMAP_KEY,
            "explode(filter(sequence(0, 63), n -> bit_get(bits, n) = 1)) AS bit",
        )
        .selectExpr(*LOG_PARTITION, "word * 64 + bit AS edge")
    )
    return (
        Timeline(gap_bounds, LOG_PARTITION, ["edge"])
        .running_sum(gap_bounds, number=F.lit(1))
        .groupBy(*LOG_PARTITION, F.expr("(number + 1) div 2"))
        .agg(
            F.expr("min(edge) AS first_offset"), F.expr("max(edge) - 1 AS last_offset")
        )
        .selectExpr(
            *LOG_PARTITION,
            "first_offset",
            "last_offset",
            "last_offset - first_offset + 1 AS missing_count",
        )
    )


def build_repair_report(
    missing_before: DataFrame, missing_after: DataFrame
) -> DataFrame:
    """Count the `restored` and `still_missing` offsets and the `ranges_left` for each originally missing range."""
    ranges = union_all(
        [
            missing_before.withColumn("remains", F.lit(0)),
            missing_after.withColumn("remains", F.lit(1)),
        ]
    )
    original_range = F.expr("if(remains = 0, struct(first_offset, last_offset), NULL)")
    with_original_range = Timeline(
        ranges, LOG_PARTITION, ["first_offset", "remains"]
    ).latest(ranges, whole=original_range)
    return with_original_range.groupBy(
        *LOG_PARTITION, "whole.first_offset", "whole.last_offset"
    ).agg(
        F.expr("sum(if(remains = 1, -missing_count, missing_count)) AS restored"),
        F.expr("sum(remains * missing_count) AS still_missing"),
        F.expr("sum(remains) AS ranges_left"),
    )


def compute_lake_coverage(previous_bitmaps: DataFrame, lake: DataFrame) -> DataFrame:
    """Compare the lake's current offset coverage with `previous_bitmaps` for each Kafka partition."""
    before = previous_bitmaps.selectExpr(
        *LOG_PARTITION, "bit_count(bits) AS offsets_before"
    )
    after = offsets.build_offset_bitmaps(lake).selectExpr(
        *LOG_PARTITION,
        "bit_count(bits) AS offsets_after",
        "word * 64 + instr(reverse(bin(bits)), '1') - 1 AS lowest",
        "word * 64 + length(bin(bits)) - 1 AS highest",
    )
    return (
        union_all([before, after])
        .groupBy(*LOG_PARTITION)
        .agg(
            *sum_columns("offsets_before", "offsets_after"),
            F.min("lowest").alias("first_offset"),
            F.max("highest").alias("last_offset"),
        )
        .withColumn(
            "missing_offsets", F.expr("last_offset - first_offset + 1 - offsets_after")
        )
    )


def compute_consumer_lag(offset_snapshots: DataFrame) -> DataFrame:
    """Compute each consumer group's lag, in messages, at each snapshot."""
    lag = f"high_offset - {_RESUME_OFFSET}"
    return offset_snapshots.groupBy("taken_at", "consumer_group").agg(
        F.expr(f"sum({lag}) AS total_lag"),
        F.expr(f"max({lag}) AS max_partition_lag"),
        F.expr("count(*) AS partition_count"),
    )


def find_unscored_changes(
    stg_listings: DataFrame, stg_risk_events: DataFrame
) -> DataFrame:
    """Find listing changes that should have been scored but have no risk record."""
    scorable = stg_listings.filter("listing_id IS NOT NULL").filter(
        "op IN ('c', 'r') OR (op = 'u' AND price_before != price_after)"
    )
    scored = stg_risk_events.selectExpr(
        "source_partition AS kafka_partition", "source_offset AS kafka_offset"
    )
    return scorable.join(scored, list(POSITION), "anti").select(
        *POSITION, "listing_id", "seller_id", "op", "event_ts"
    )
