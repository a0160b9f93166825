"""Duplicate photo detection over a full table of listings or changes, ordered by creation time and then by ID."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import rules, schemas
from stallwatch.functions import json_values as js, photos, times
from stallwatch.operators import graph, hamming
from stallwatch.operators.frames import sum_columns, union_all, with_evaluated
from stallwatch.operators.joins import lookup_join
from stallwatch.operators.sightings import Sightings
from stallwatch.operators.timeline import Timeline
from stallwatch.schemas import POSITION
from stallwatch.trust.texts import LISTING_SORT_KEY
from stallwatch.workspace import materialize

_SAME_SELLER_MATCH_CRITERIA = hamming.HammingCriteria(
    hamming.MATCH_ALL_MASKS, rules.MAX_PHOTO_DISTANCE, ("seller_id",)
)


def build_photo_match_criteria(
    max_distance: int = rules.MAX_PHOTO_DISTANCE,
) -> hamming.HammingCriteria:
    """Build the detector's match criteria: hashes within Hamming distance `max_distance` that share a quarter."""
    return hamming.HammingCriteria(photos.QUARTER_MASKS, max_distance)


def build_photo_edges(
    listings: DataFrame, max_distance: int = rules.MAX_PHOTO_DISTANCE
) -> DataFrame:
    """Return a spanning set of (`earlier`, `later`) edges between listings with matching photos.

    Every listing whose photo matches an earlier one appears as `later` in at least one edge.
    """
    listing_hashes = listings.filter("image_phash IS NOT NULL").selectExpr(
        "image_phash AS phash", f"{LISTING_SORT_KEY} AS listing"
    )
    hash_counts = materialize(
        listing_hashes.groupBy("phash").agg(
            F.min("listing").alias("id"), F.count("*").alias("copies")
        )
    )
    similar_pairs = hamming.find_spanning_pairs(
        hash_counts.selectExpr("id", "phash", "true AS probe"),
        build_photo_match_criteria(max_distance),
    )
    exact_duplicates = lookup_join(
        listing_hashes, hash_counts.filter("copies > 1"), ["phash"]
    ).filter("listing != id")
    return similar_pairs.selectExpr("a.id AS earlier", "b.id AS later").union(
        exact_duplicates.select("id", "listing")
    )


def find_similar_hash_pairs(listings: DataFrame) -> DataFrame:
    """Return all near-duplicate hash pairs, and whether the detector's quarter lookup can find each one."""
    hash_counts = materialize(_select_photo_hashes(listings).groupBy("phash").count())
    max_distance = rules.MAX_PHOTO_DISTANCE
    criteria = hamming.HammingCriteria(
        hamming.cheapest_masks(max_distance, hash_counts.count()), max_distance
    )
    return hamming.find_close_pairs(
        hash_counts.selectExpr("*", "phash AS id", "true AS probe"), criteria
    ).select(
        F.col("a.phash").alias("hash_a"),
        F.col("b.phash").alias("hash_b"),
        "distance",
        photos.share_quarter(F.col("a.phash"), F.col("b.phash")).alias(
            "shares_quarter"
        ),
        F.col("a.count").alias("listings_a"),
        F.col("b.count").alias("listings_b"),
    )


def count_candidates(listings: DataFrame) -> DataFrame:
    """For each photo, count the earlier listings that share a hash quarter (`candidates`) and those that match it.

    Candidate pairs are never enumerated. They are counted by inclusion-exclusion over the 15 non-empty subsets
    of quarters, each of which needs only a running count.
    """
    terms = [
        f"{reduce(or_, quarters)}L, {(-1) ** (size + 1)}"
        for size in range(1, len(photos.QUARTER_MASKS) + 1)
        for quarters in combinations(photos.QUARTER_MASKS, size)
    ]
    masked = _select_photo_hashes(listings).selectExpr(
        "*", f"stack({len(terms)}, {', '.join(terms)}) AS (mask, sign)"
    )
    masked = masked.selectExpr("owner", "at", "sign", "mask", "phash & mask AS bits")
    ranked = Timeline(masked, ["bits", "mask"], ["at", "owner"]).running_sum(
        masked, rank=F.lit(1)
    )
    candidate_counts = ranked.selectExpr("owner", "sign * (rank - 1) AS candidates")
    counts = union_all([candidate_counts, _build_occurrences(listings).match_counts()])
    return counts.groupBy(F.col("owner").alias("listing_id")).agg(
        *sum_columns("candidates", "matches")
    )


def trace_repost_lineage(listings: DataFrame) -> DataFrame:
    """Return each listing's parent (the most recent earlier listing with a matching photo), lineage root and depth."""
    parents = (
        _build_occurrences(listings)
        .last_matches()
        .selectExpr("at", "owner AS node", "last.owner AS parent")
    )
    lineage = graph.roots(parents, ["at", "node"]).withColumnRenamed(
        "node", "listing_id"
    )
    return listings.join(lineage, "listing_id", "left").selectExpr(
        "listing_id",
        "parent AS parent_id",
        "coalesce(root, listing_id) AS root_id",
        "zeroifnull(depth) AS depth",
    )


def find_reposts_after_delete(lake: DataFrame) -> DataFrame:
    """Find create events whose photo nearly duplicates that of another listing the same seller deleted earlier.

    If several delete events match, the latest is reported.
    """
    row_image_schema = "listing_id bigint, seller_id bigint, image_phash bigint"
    changes = with_evaluated(
        lake.filter(f"topic = '{schemas.LISTINGS_TOPIC}' AND op IN ('c', 'd')"),
        image=js.parse_object(
            F.expr("if(op = 'c', after_json, before_json)"), row_image_schema
        ),
    )
    occurrences = materialize(
        changes.selectExpr(
            *POSITION, "image.*", "source_ts_ms AS at", "int(op = 'd') AS shown"
        )
        .withColumnsRenamed({"image_phash": "phash", "listing_id": "owner"})
        .dropna()
        .distinct()
    )
    reposts = Sightings(
        occurrences, _SAME_SELLER_MATCH_CRITERIA, ["at", "shown", "owner"], POSITION
    ).last_matches()
    return reposts.selectExpr(
        *POSITION,
        "owner AS listing_id",
        "seller_id",
        "last.owner AS deleted_listing_id",
        "-last.nearness AS distance",
        "at - last.at AS gap_ms",
    )


def _select_photo_hashes(listings: DataFrame) -> DataFrame:
    created_us = times.epoch_us(F.col("created_at"))
    return listings.filter("image_phash IS NOT NULL").select(
        F.col("listing_id").alias("owner"),
        created_us.alias("at"),
        F.col("image_phash").alias("phash"),
    )


def _build_occurrences(listings: DataFrame) -> Sightings:
    """Build a probe row (`shown` = 0) and an index row (`shown` = 1) per photo, probe first to avoid self-matches."""
    occurrences = _select_photo_hashes(listings).withColumn(
        "shown", F.explode(F.lit([0, 1]))
    )
    return Sightings(
        occurrences, build_photo_match_criteria(), ["at", "owner", "shown"]
    )
