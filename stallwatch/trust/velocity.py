"""Posting velocity: the number of listings a seller created in the ten-minute window ending at each listing."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions import kernels, times
from stallwatch.operators.frames import last_per_key, union_all
from stallwatch.operators.scans import scan_groups
from stallwatch.operators.timeline import BLOCK_COLUMN, COLD_BLOCK, Timeline
from stallwatch.rules import Limits
from stallwatch.schemas import ARRIVAL_ORDER, POSITION
from stallwatch.workspace import materialize


def _get_window_and_retention_us(config: Limits) -> tuple[int, int]:
    """Return the window length and the state retention period in microseconds."""
    us_per_second = times.MICROS_PER_SECOND
    return (
        config.velocity_window_seconds * us_per_second,
        config.velocity_memory_seconds * us_per_second,
    )


def _velocity_flag_expr(config: Limits) -> str:
    return f"recent_listings >= {config.velocity_listings} AS is_velocity"


def compute_velocity_by_creation_time(
    listings: DataFrame, config: Limits = Limits()
) -> DataFrame:
    """Compute each listing's `recent_listings` and `is_velocity` over a complete listings table.

    Uses a running sum of +1/-1 events as listings enter and leave the window. This stays linear, whereas a sliding
    window frame would re-aggregate a whole burst for each of its rows.
    """
    window_us, _ = _get_window_and_retention_us(config)
    events = listings.withColumn(
        "created", times.epoch_us(F.col("created_at"))
    ).selectExpr(
        "listing_id",
        "seller_id",
        f"stack(3, created, 0, 1, created, 1, 0, created + {window_us + 1}, 0, -1) AS (at, reads, change)",
    )
    timeline = Timeline(events, ["seller_id"], ["at", "reads", "listing_id"])
    counts = timeline.running_sum(events, recent_listings=F.col("change")).filter(
        "reads = 1"
    )
    return counts.selectExpr(
        "listing_id", "seller_id", "recent_listings", _velocity_flag_expr(config)
    )


def compute_velocity_on_arrival(
    postings: DataFrame, config: Limits = Limits()
) -> DataFrame:
    """Add `recent_listings` and `is_velocity` as of each posting's arrival, and flag retained rows as `remembered`.

    `postings` has `seller_id`, `listing_id`, `created` (microseconds) and `ARRIVAL_ORDER`, and is read
    several times. A seller's posting stays in state until the same listing arrives again, or until a posting arrives
    that was created at least the retention period after it. Pass the retained rows back in to continue a stream.
    """
    timeline = Timeline(postings, ["seller_id"], ARRIVAL_ORDER)
    blocks = timeline.with_blocks(postings)
    if timeline.block_count:
        counts = _count_across_blocks(
            materialize(blocks),
            timeline.block_count,
            *_get_window_and_retention_us(config),
        )
    else:
        counts = _count_within_blocks(blocks, *_get_window_and_retention_us(config))
    return counts.selectExpr(
        *postings.columns, "recent_listings", _velocity_flag_expr(config), "remembered"
    )


def _count_within_blocks(
    blocks: DataFrame, window_us: int, retention_us: int
) -> DataFrame:
    scan = kernels.retained_window_counts(
        "listing_id", "created", window_us, retention_us
    )
    return scan_groups(
        blocks,
        ["seller_id", BLOCK_COLUMN],
        ARRIVAL_ORDER,
        scan,
        "recent_listings bigint, remembered boolean",
    )


def _count_across_blocks(
    blocks: DataFrame, block_count: int, window_us: int, retention_us: int
) -> DataFrame:
    """Count within each block of a hot seller, then add the postings carried over from earlier blocks.

    A posting whose listing reappears in a later block is copied to that block, which evicts it at the correct
    row. This adds at most one row to a block for each of its original rows.
    """
    block_window = Window.partitionBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hot_postings = materialize(
        blocks.filter(F.col(BLOCK_COLUMN) != COLD_BLOCK).withColumns(
            {
                "newest_so_far": F.max("created").over(
                    block_window.orderBy(*ARRIVAL_ORDER)
                ),
                "newest_to_come": F.max("created").over(
                    block_window.orderBy(*map(F.desc, ARRIVAL_ORDER))
                ),
            }
        )
    )
    carryover = materialize(
        _find_carryover_postings(hot_postings, block_count, retention_us)
    )
    superseded = carryover.filter("replaced_in <= coalesce(forgotten_in, replaced_in)")
    replicas = superseded.withColumn(BLOCK_COLUMN, F.col("replaced_in")).selectExpr(
        *blocks.columns, "true AS is_guest"
    )
    local_counts = _count_within_blocks(
        union_all([blocks, replicas]), window_us, retention_us
    ).filter("is_guest IS NULL")
    retained = carryover.filter(
        "replaced_in IS NULL AND forgotten_in IS NULL"
    ).selectExpr(*POSITION, "true AS lasts")
    return (
        local_counts.join(
            _count_carryover_postings(
                hot_postings, carryover, block_count, window_us, retention_us
            ),
            list(POSITION),
            "left",
        )
        .join(retained, list(POSITION), "left")
        .withColumn(
            "recent_listings", F.expr("recent_listings + zeroifnull(inherited)")
        )
        .withColumn(
            "remembered",
            F.expr(f"if({BLOCK_COLUMN} = {COLD_BLOCK}, remembered, lasts IS NOT NULL)"),
        )
    )


def _find_carryover_postings(
    hot_postings: DataFrame, block_count: int, retention_us: int
) -> DataFrame:
    """Return postings retained past their own block, with the blocks where they are replaced or expire, if any."""
    block_maxima = np.full(block_count + 1, np.iinfo(np.int64).min)
    block_sellers = np.zeros(block_count + 1, np.int64)
    # Safe to collect: one row per block, and a timeline has a bounded number of blocks.
    for block, seller_id, max_created in (
        hot_postings.groupBy(BLOCK_COLUMN, "seller_id").agg(F.max("created")).collect()
    ):
        block_maxima[block], block_sellers[block] = max_created, seller_id
    expiry_block_udf = F.arrow_udf(
        kernels.first_block_reaching(block_maxima, block_sellers), "int"
    )
    return (
        last_per_key(hot_postings, [BLOCK_COLUMN, "listing_id"], ARRIVAL_ORDER)
        .withColumn(
            "replaced_in",
            F.lead(BLOCK_COLUMN).over(
                Window.partitionBy("seller_id", "listing_id").orderBy(BLOCK_COLUMN)
            ),
        )
        .filter(f"newest_to_come < created + {retention_us}")
        .withColumn(
            "forgotten_in",
            expiry_block_udf(BLOCK_COLUMN, F.col("created") + retention_us),
        )
    )


def _count_carryover_postings(
    hot_postings: DataFrame,
    carryover: DataFrame,
    block_count: int,
    window_us: int,
    retention_us: int,
) -> DataFrame:
    """For each posting, count the postings from earlier blocks that fall in its window and are still retained.

    A carryover posting adds +1 for blocks after its own and -1 for those after its last. Block e precedes block
    b if and only if, at the highest bit where they differ, e has 0 and b has 1. Each (bit, higher bits) pair thus forms
    one timeline ordered by creation time, where a posting queries the running sum at both ends of its window.
    """
    deltas = carryover.selectExpr(
        "seller_id",
        *POSITION,
        "created AS at",
        "0 AS reads",
        f"stack(2, {BLOCK_COLUMN}, 1, least(forgotten_in, replaced_in - 1), -1) AS (block, change)",
    )
    exclusive_lower_bound = f"least(created, greatest(created - {window_us + 1}, newest_so_far - {retention_us}))"
    boundary_queries = hot_postings.selectExpr(
        "seller_id",
        *POSITION,
        f"stack(2, created, 1, {exclusive_lower_bound}, -1) AS (at, sign)",
        "1 AS reads",
        f"{BLOCK_COLUMN} AS block",
        "0 AS change",
    )
    events = (
        union_all([deltas, boundary_queries])
        .withColumn("bit", F.explode(F.lit(list(range(block_count.bit_length())))))
        .filter("bit_get(block, bit) = reads")
        .withColumn("higher_bits", F.expr("shiftright(block, bit + 1)"))
    )
    timeline = Timeline(
        events, ["seller_id", "bit", "higher_bits"], ["at", "reads", *POSITION]
    )
    prefix_sums = timeline.running_sum(events, known=F.col("change")).filter(
        "reads = 1"
    )
    return prefix_sums.groupBy(*POSITION).agg(F.expr("sum(sign * known) AS inherited"))
