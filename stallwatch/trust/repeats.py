"""Detect whether an incoming text or photo duplicates an earlier one from another listing.

An occurrence is a `fingerprint` plus a `seen` struct: its position in arrival order, then its listing ID.
Only two occurrences of a fingerprint can affect other matches: the first, and the first from a different
listing. The index therefore holds at most two rows per fingerprint, and a stock photo is compared once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import rules, schemas
from stallwatch.functions import photos, text
from stallwatch.operators import crowds, hamming
from stallwatch.operators.buckets import (
    Matcher,
    is_earlier,
    find_similar_pairs,
    prune_singleton_buckets,
)
from stallwatch.operators.frames import first_per_key, union_all
from stallwatch.operators.joins import lookup_join, apply_bloom_filter
from stallwatch.trust.photos import build_photo_match_criteria
from stallwatch.trust.texts import with_signature
from stallwatch.workspace import materialize

_OCCURRENCE_POSITION = f"struct({', '.join(schemas.ARRIVAL_ORDER)}, listing_id) AS seen"
_IS_EXACT_DUPLICATE = "second <= seen"
_TEXT_BUCKETS = "transform(fingerprint.bands, (key, band) -> xxhash64(fingerprint.category, band, key))"


@dataclass(frozen=True)
class SimilarityMatcher:
    """A strategy for detecting duplicate content across listings.

    `sightings` extracts occurrences from listing changes, and similar fingerprints share one of their `buckets`.
    Given occurrences and the output of `get_first_occurrences`, `nearest` returns each occurrence's position,
    listing ID and `min_distance` to an earlier match from another listing, if any.
    """

    fingerprint_type: str
    sightings: Callable[[DataFrame], DataFrame]
    buckets: str
    nearest: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def index_schema(self) -> str:
        """The schema of the occurrence index."""
        return f"fingerprint {self.fingerprint_type}, seen struct<{schemas.ARRIVAL}, listing_id bigint>"


def _extract_text_occurrences(listings: DataFrame) -> DataFrame:
    bands = F.col("band_keys").alias("bands")
    bits = text.compact_signature(F.col("signature")).alias("bits")
    return with_signature(listings).select(
        F.struct("category", bands, bits).alias("fingerprint"),
        F.expr(_OCCURRENCE_POSITION),
    )


def _find_nearest_text(
    min_similarity: float, sightings: DataFrame, firsts: DataFrame
) -> DataFrame:
    def is_similar(a: Column, b: Column) -> Column:
        return text.estimate_jaccard_compact(a["bits"], b["bits"]) >= min_similarity

    def to_distance_pairs(candidates: DataFrame) -> DataFrame:
        # Skip deduplication: each task reduces its pairs to one match per text, so no pair is shuffled.
        return candidates.selectExpr(
            "struct(a.id, a.second) AS a",
            "struct(b.id, b.second) AS b",
            "1 AS distance",
        )

    def is_earlier_from_other_listing(leader: Column, member: Column) -> Column:
        return is_earlier(leader, member) & (
            leader["id"]["listing_id"] != member["id"]["listing_id"]
        )

    entries = firsts.selectExpr(
        f"explode({_TEXT_BUCKETS}) AS bucket",
        "struct(id, second, fingerprint.bits) AS item",
        "probe",
    )
    pairs = find_similar_pairs(
        prune_singleton_buckets(entries),
        Matcher(is_similar, to_distance_pairs),
        is_earlier_from_other_listing,
    )
    return _find_nearest_from_pairs(pairs, 1, sightings, firsts)


def _extract_photo_occurrences(listings: DataFrame) -> DataFrame:
    return listings.filter("image_phash IS NOT NULL").selectExpr(
        "image_phash AS fingerprint", _OCCURRENCE_POSITION
    )


def _find_nearest_photo(
    closeness: hamming.HammingCriteria, sightings: DataFrame, firsts: DataFrame
) -> DataFrame:
    pairs, hot_keys = hamming.find_pairs_and_hot_keys(
        firsts.withColumnRenamed("fingerprint", "phash"), closeness
    )
    nearest = _find_nearest_from_pairs(pairs, closeness.max_distance, sightings, firsts)
    if hot_keys is None:
        return nearest
    hot_fingerprints = materialize(
        lookup_join(firsts, hot_keys.toDF("fingerprint"), ["fingerprint"], "semi")
    )
    probe_rows = lookup_join(sightings, hot_fingerprints, ["fingerprint"]).filter(
        f"({_IS_EXACT_DUPLICATE}) IS NOT TRUE"
    )
    index_rows = hot_fingerprints.withColumn(
        "seen", F.explode(F.array_compact(F.array("id", "second")))
    )
    rows = union_all(
        [
            probe_rows.withColumn("shown", F.lit(0)),
            index_rows.withColumn("shown", F.lit(1)),
        ]
    ).selectExpr(
        "seen.*",
        "fingerprint AS phash",
        "seen.listing_id AS owner",
        "seen.kafka_ts_ms AS at",
        "shown",
    )
    hot_key_matches = crowds.earlier_matches(
        rows, [*schemas.ARRIVAL_ORDER, "shown"], closeness
    )
    grouped_matches = union_all([nearest, hot_key_matches]).groupBy(
        *schemas.POSITION, "listing_id"
    )
    return grouped_matches.agg(F.min("min_distance").alias("min_distance"))


def build_text_matcher(
    min_similarity: float = rules.MIN_TEXT_SIMILARITY,
) -> SimilarityMatcher:
    """Build a matcher for same-category texts with a shared LSH band and estimated similarity >= `min_similarity`."""
    return SimilarityMatcher(
        fingerprint_type="struct<category string, bands array<bigint>, bits array<bigint>>",
        sightings=_extract_text_occurrences,
        buckets=_TEXT_BUCKETS,
        nearest=partial(_find_nearest_text, min_similarity),
    )


def build_photo_matcher(
    max_distance: int = rules.MAX_PHOTO_DISTANCE,
) -> SimilarityMatcher:
    """Build a matcher for photo hashes with an identical quarter and Hamming distance <= `max_distance`."""
    bucket_exprs = (
        f"xxhash64({mask}L, fingerprint & {mask}L)"
        for mask in photos.refined_quarter_masks(max_distance)
    )
    return SimilarityMatcher(
        fingerprint_type="bigint",
        sightings=_extract_photo_occurrences,
        buckets=f"array({', '.join(bucket_exprs)})",
        nearest=partial(_find_nearest_photo, build_photo_match_criteria(max_distance)),
    )


def find_index_candidates(
    index: DataFrame, sightings: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Return index rows that may share a bucket with `sightings`, with duplicates. The index is never shuffled."""
    bucket_expr = f"explode({matcher.buckets}) AS bucket"
    return apply_bloom_filter(
        index.selectExpr("*", bucket_expr), sightings.selectExpr(bucket_expr), "bucket"
    ).drop("bucket")


def get_first_occurrences(sightings: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Return each fingerprint's first occurrence as `id` and its first from a different listing as `second`.

    `probe` is true if the first listing is among the new `sightings`. An occurrence from any other listing is an
    exact duplicate of the first, so it needs no similarity search.
    """
    per_listing = (
        sightings.withColumn("probe", F.lit(True))
        .unionByName(index_rows.withColumn("probe", F.lit(False)))
        .groupBy("fingerprint", "seen.listing_id")
        .agg(F.min("seen").alias("seen"), F.bool_or("probe").alias("probe"))
    )
    return materialize(
        first_per_key(per_listing, ["fingerprint"], ["seen"], 2)
        .groupBy("fingerprint")
        .agg(
            F.expr("min(seen) AS id"),
            F.expr("if(count(*) > 1, max(seen), NULL) AS second"),
            F.expr("min_by(probe, seen) AS probe"),
        )
    )


def get_index_additions(firsts: DataFrame, batch_id: int) -> DataFrame:
    """Return the occurrences from `get_first_occurrences` that arrived in the given batch."""
    return firsts.selectExpr(
        "fingerprint", "explode(array(id, second)) AS seen"
    ).filter(F.col("seen.batch") == batch_id)


def _find_nearest_from_pairs(
    pairs: DataFrame, max_distance: int, sightings: DataFrame, firsts: DataFrame
) -> DataFrame:
    """Compute `SimilarityMatcher.nearest` from exact fingerprint matches and from `pairs` with `distance` >= 1."""
    distances = range(1, max_distance + 1)
    earliest_matches = (
        pairs.selectExpr("distance", "stack(2, a, b, b, a) AS (own, other)")
        .withColumn(
            "witness",
            F.expr(
                "if(other.id.listing_id = own.id.listing_id, other.second, other.id)"
            ),
        )
        .groupBy("own.id")
        .agg(
            *(
                F.expr(f"min(if(distance = {d}, witness, NULL)) AS witness_{d}")
                for d in distances
            )
        )
    )
    fingerprint_matches = lookup_join(firsts, earliest_matches, ["id"], "left")
    when_clauses = " ".join(f"WHEN witness_{d} < seen THEN {d}" for d in distances)
    return lookup_join(sightings, fingerprint_matches, ["fingerprint"]).selectExpr(
        *(f"seen.{column}" for column in (*schemas.POSITION, "listing_id")),
        f"CASE WHEN {_IS_EXACT_DUPLICATE} THEN 0 {when_clauses} END AS min_distance",
    )
