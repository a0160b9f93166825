"""Hamming distance self-join of 64-bit hashes, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Hashes within d bits of each other are equal on at least k of any d + k disjoint sets of bit positions (bands),
so each combination of k bands defines a bucket, and only hashes that share a bucket are compared.
"""

from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import photos
from stallwatch.operators.buckets import (
    Matcher,
    is_earlier,
    find_similar_pairs,
    select_spanning_pairs,
    find_pairs_and_hot_entries,
)
from stallwatch.operators.joins import lookup_join
from stallwatch.workspace import materialize

# One bucket per scope. Suitable when most scopes are small, since large buckets are refined anyway.
MATCH_ALL_MASKS = (0,)

# Approximate number of hash pairs that can be compared in the time it takes to shuffle and sort one hash.
_COMPARISONS_PER_SHUFFLE = 50


@dataclass(frozen=True)
class HammingCriteria:
    """Two hashes match if they share a `scope`, are within `max_distance` and are equal under any of `masks`."""

    masks: tuple[int, ...]
    max_distance: int
    scope: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a hash."""
        return [*self.scope, "phash"]

    def mask_array(self) -> Column:
        """Return the masks as a literal array column."""
        return F.expr(f"array({', '.join(f'{mask}L' for mask in self.masks)})")

    def holds(self, a: Column, b: Column) -> Column:
        """Return whether two structs containing the `keys` fields match."""
        condition = photos.hamming_distance(a["phash"], b["phash"]) <= self.max_distance
        for column in self.scope:
            condition &= a[column] == b[column]
        return condition & photos.equal_under_any_mask(
            a["phash"], b["phash"], self.masks
        )


def complete_masks(max_distance: int, bands_per_mask: int = 2) -> tuple[int, ...]:
    """Return masks such that any two hashes within `max_distance` are equal under at least one."""
    num_bands = max_distance + bands_per_mask
    band_combinations = combinations(range(num_bands), bands_per_mask)
    return tuple(
        photos.bit_mask(bit for bit in range(64) if bit % num_bands in bands)
        for bands in band_combinations
    )


def cheapest_masks(max_distance: int, hash_count: int) -> tuple[int, ...]:
    """Return the cheapest `complete_masks` for `hash_count`: wider masks shrink buckets, but more are needed."""

    def estimate_cost(masks: tuple[int, ...]) -> float:
        return sum(
            _COMPARISONS_PER_SHUFFLE + hash_count / 2 ** (mask % 2**64).bit_count()
            for mask in masks
        )

    return min(
        (
            complete_masks(max_distance, bands_per_mask)
            for bands_per_mask in range(1, 5)
        ),
        key=estimate_cost,
    )


def find_close_pairs(items: DataFrame, criteria: HammingCriteria) -> DataFrame:
    """Return the pairs `a`, `b` of `items` that match `criteria`, with their `distance`.

    `items` must have the columns `id` and `probe` (see `operators.buckets`) and `criteria.keys`. Any additional
    columns are preserved in `a` and `b`.
    """
    return find_similar_pairs(_entries(items, criteria), _build_matcher(criteria))


def find_spanning_pairs(items: DataFrame, criteria: HammingCriteria) -> DataFrame:
    """Return a subset of `find_close_pairs` that preserves connectivity and which items have an earlier match.

    Redundant pairs are dropped in the task that finds them, so shuffle size scales with items rather than pairs.
    """

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return matcher.confirm(select_spanning_pairs(candidates, criteria.keys))

    matcher = _build_matcher(criteria)
    return find_similar_pairs(
        _entries(items, criteria),
        replace(matcher, confirm=verify_candidates),
        is_earlier,
    )


def find_pairs_and_hot_keys(
    items: DataFrame, criteria: HammingCriteria
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matching pairs that are cheap to enumerate, and the hot keys covering all other pairs (or None)."""
    pairs, hot_entries = find_pairs_and_hot_entries(
        _entries(items, criteria), _build_matcher(criteria)
    )
    return pairs, (
        None
        if hot_entries is None
        else hot_entries.select("item.*").select(*criteria.keys).distinct()
    )


def _entries(items: DataFrame, criteria: HammingCriteria) -> DataFrame:
    item = F.struct(
        "id", *(column for column in items.columns if column not in ("id", "probe"))
    )
    bucket = F.xxhash64(*criteria.scope, "mask", F.expr("phash & mask"))
    masked = items.withColumn("mask", F.explode(criteria.mask_array()))
    return masked.select(bucket.alias("bucket"), item.alias("item"), "probe")


def _build_matcher(criteria: HammingCriteria) -> Matcher:
    def deduplicate_and_score(candidates: DataFrame) -> DataFrame:
        return candidates.distinct().withColumn(
            "distance", photos.hamming_distance(F.col("a.phash"), F.col("b.phash"))
        )

    return Matcher(
        criteria.holds,
        deduplicate_and_score,
        lambda hot_entries: _refine_buckets(hot_entries, criteria.max_distance),
    )


def _refine_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split each bucket's varying bits round-robin into `max_distance` + 1 bands, and re-bucket by each band."""
    varying_bits_sql = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> varying & bit != 0)"
    band_bits_sql = f"filter(bits, (bit, place) -> place % {max_distance + 1} = part)"
    band_masks_sql = f"transform(sequence(0, {max_distance}), part -> aggregate({band_bits_sql}, 0L, (mask, bit) -> mask | bit))"
    masks = (
        entries.groupBy("bucket")
        .agg(F.expr("bit_or(item.phash) ^ bit_and(item.phash) AS varying"))
        .selectExpr("bucket", f"{varying_bits_sql} AS bits")
        .selectExpr("bucket", f"{band_masks_sql} AS masks")
    )
    masked = materialize(lookup_join(entries, masks, ["bucket"])).withColumn(
        "mask", F.explode("masks")
    )
    return masked.selectExpr(
        "bucket AS parent",
        "xxhash64(bucket, mask, item.phash & mask) AS bucket",
        "item",
        "probe",
    )
