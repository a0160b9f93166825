"""Find earlier matches within a dense cluster of similar hashes, without enumerating all of its pairs.

Each input row is a sighting of a `phash` by an `owner` at time `at`. A query row (`shown` = 0) matches earlier
reference rows (`shown` = 1) from other owners that are within the maximum Hamming distance.

The query rows of each bucket are split into blocks. A block is compared with every reference row in its own time range,
while earlier reference rows are summarized into at most two rows per hash. Comparisons run in tiles of bounded
size, and each tile emits only aggregates per query row. A query that needs only its latest match first checks the
most recent reference rows, where nearly every member of a cluster finds one.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import kernels
from stallwatch.operators.frames import union_all
from stallwatch.operators.hamming import HammingCriteria
from stallwatch.operators.joins import broadcast_if_small, lookup_join
from stallwatch.operators.scans import scan_groups
from stallwatch.operators.timeline import Timeline
from stallwatch.session import get_setting, get_shuffle_partitions
from stallwatch.workspace import materialize

_TILE_RESULT_SCHEMA = "matches bigint, min_distance int, last_at bigint, last_owner bigint, last_distance int"
_MATCH_COLUMNS = ("matches", "min_distance", "last")


def earlier_matches(
    sightings: DataFrame, order: Sequence[str], closeness: HammingCriteria
) -> DataFrame:
    """Return partial match aggregates for the query rows that have matches. A query row may appear several times.

    The aggregates are `min_distance`, the `last` match as a struct of `at`, `owner` and `nearness` (the negated
    distance), and the count `matches`, which is exact if no owner has a query row after one of its own reference rows.
    """
    return _among_all(_apply_masks(sightings, closeness), order, closeness).select(
        *sightings.columns, *_MATCH_COLUMNS
    )


def latest_matches(
    sightings: DataFrame, order: Sequence[str], closeness: HammingCriteria
) -> DataFrame:
    """Return a few rows per matched query row, each with a match in `last`. The maximum `last` is the latest match.

    The reference rows of each bucket are split into blocks, and each query row is compared with the two most recent
    ones. Only unresolved queries fall back to a comparison with all earlier hashes.
    """
    tile_rows = get_setting(sightings.sparkSession, "tileRows")
    bucket_keys = _bucket_columns(closeness)
    masked = _apply_masks(sightings, closeness)
    numbered = materialize(
        Timeline(masked, bucket_keys, order)
        .running_sum(masked, turn=F.col("shown"))
        .filter("turn > 0")
        .withColumns(
            {
                "block": F.expr(f"(turn - 1) div {tile_rows}"),
                "weight": F.col("shown").cast("bigint"),
            }
        )
    )
    queries = numbered.filter("shown = 0")
    references = numbered.filter("shown = 1")
    exploded_queries = queries.withColumn(
        "block", F.expr("explode(sequence(greatest(block - 1, 0), block))")
    )
    # Allow the same match to be found in several buckets, so that it resolves the query row in each of them.
    recent_matches = materialize(
        _match_in_tiles(
            exploded_queries,
            references,
            masked.columns,
            order,
            replace(closeness, masks=()),
        )
    )

    # If a match ties with its block's first row, the previous block may hold a closer match with the same time and owner.
    block_starts = references.filter(f"(turn - 1) % {tile_rows} = 0").selectExpr(
        *bucket_keys, "block", "struct(at, owner) AS opening"
    )
    resolved = lookup_join(
        recent_matches, block_starts, [*bucket_keys, "block"]
    ).filter("struct(last.at, last.owner) > opening")
    row_keys = [*bucket_keys, *order]
    unresolved = materialize(
        lookup_join(
            queries.filter("block > 1"), resolved.select(*row_keys), row_keys, "anti"
        )
    )
    match_dfs = [recent_matches]
    if not unresolved.isEmpty():
        fallback_references = lookup_join(
            references,
            broadcast_if_small(unresolved.select(*bucket_keys).distinct()),
            bucket_keys,
            "semi",
        )
        match_dfs.append(
            _among_all(
                union_all([unresolved, fallback_references]).select(*masked.columns),
                order,
                closeness,
            )
        )
    return union_all(match_dfs).select(*sightings.columns, "last")


def _bucket_columns(closeness: HammingCriteria) -> list[str]:
    return [*closeness.scope, "mask_number", "bits"]


def _apply_masks(sightings: DataFrame, closeness: HammingCriteria) -> DataFrame:
    masked = materialize(sightings).select(
        "*", F.posexplode(closeness.mask_array()).alias("mask_number", "mask")
    )
    return masked.withColumn("bits", F.expr("phash & mask")).drop("mask")


def _among_all(
    masked: DataFrame, order: Sequence[str], closeness: HammingCriteria
) -> DataFrame:
    tile_rows = get_setting(masked.sparkSession, "tileRows")
    bucket_keys = _bucket_columns(closeness)
    # Number the query rows from 0, and give each reference row the number of the next query row.
    numbered = materialize(
        Timeline(masked, bucket_keys, order)
        .running_sum(masked, asked=1 - F.col("shown"))
        .withColumn("turn", F.expr("asked - 1 + shown"))
        .withColumn("block", F.expr(f"turn div {tile_rows}"))
    )
    queries = numbered.filter("shown = 0")
    query_bounds = queries.groupBy(*bucket_keys).agg(
        F.max("turn").alias("last_turn"), F.max("block").alias("last_block")
    )
    references = materialize(
        lookup_join(numbered.filter("shown = 1"), query_bounds, bucket_keys).filter(
            "turn <= last_turn"
        )
    )
    weighted_references = union_all(
        [
            references.withColumn("weight", F.lit(1)),
            _summarize_earlier_blocks(references, bucket_keys),
        ]
    )
    return _match_in_tiles(
        weighted_references,
        queries.withColumn("weight", F.lit(0)),
        masked.columns,
        order,
        closeness,
    )


def _match_in_tiles(
    large_df: DataFrame,
    small_df: DataFrame,
    columns: list[str],
    order: Sequence[str],
    closeness: HammingCriteria,
) -> DataFrame:
    """Within each block, salt `large_df` into slices and compare each slice with the block's rows from `small_df`."""
    spark = large_df.sparkSession
    block_keys = [*_bucket_columns(closeness), "block"]
    tile_rows = get_setting(spark, "tileRows")
    slice_counts = broadcast_if_small(
        large_df.groupBy(*block_keys).agg(
            F.ceil(F.count("*") / tile_rows).alias("slices")
        )
    )
    salted = lookup_join(large_df, slice_counts, block_keys).withColumn(
        "slice", F.pmod(F.xxhash64("phash", *order), "slices")
    )
    replicated = lookup_join(small_df, slice_counts, block_keys).withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    tile_keys = [*block_keys, "slice"]
    tiles = union_all([replicated, salted]).select(
        *columns, "block", "slice", "turn", "weight"
    )
    match_kernel = kernels.tile_matches(closeness.masks, closeness.max_distance)
    tile_results = scan_groups(
        tiles,
        tile_keys,
        ["shown", "at", "owner"],
        match_kernel,
        _TILE_RESULT_SCHEMA,
        get_shuffle_partitions(spark),
    )
    last_match_expr = (
        "struct(last_at AS at, last_owner AS owner, -last_distance AS nearness) AS last"
    )
    return tile_results.filter("min_distance IS NOT NULL").selectExpr(
        *columns, "block", "matches", "min_distance", last_match_expr
    )


def _summarize_earlier_blocks(
    references: DataFrame, bucket_keys: list[str]
) -> DataFrame:
    """For each block, return reference rows that summarize all earlier blocks.

    Per hash, these are the latest sighting, with the total count as its `weight`, and the latest by a different owner.
    """
    keys = [*bucket_keys, "phash"]
    timeline = Timeline(references, keys, ["block", "at", "owner"])
    sighting_counts = references.groupBy(*keys, "last_block", *timeline.order).count()
    running_counts = timeline.running_sum(
        timeline.settled(sighting_counts), weight=F.col("count")
    )
    lagged = timeline.previous(
        timeline.settled(running_counts), before=F.struct("at", "owner")
    )
    lagged = timeline.latest(
        timeline.settled(lagged),
        other=F.expr("if(before.owner != owner, before, NULL)"),
    )
    block_ranges = (
        timeline.following(timeline.settled(lagged), next_block=F.col("block"))
        .withColumn("until", F.coalesce("next_block", "last_block"))
        .filter("until > block")
        .selectExpr(
            *keys,
            "block",
            "until",
            "stack(2, at, owner, weight, other.at, other.owner, 0L)",
        )
        .toDF(*keys, "block", "until", "at", "owner", "weight")
        .filter("owner IS NOT NULL")
    )
    return materialize(block_ranges).selectExpr(
        *keys,
        "at",
        "owner",
        "weight",
        "1 AS shown",
        "0L AS turn",
        "explode(sequence(block + 1, until)) AS block",
    )
