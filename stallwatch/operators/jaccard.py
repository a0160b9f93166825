"""Exact Jaccard similarity self-join of sets, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With each set's tokens sorted by ascending frequency, two similar sets share a token within a short prefix of both.
Prefix tokens are the bucket keys, so boilerplate common to many sets is never used as a join key. When even the
rarest tokens are common, a hot bucket is split by the next shared token (Wang, Li and Feng, 2012). A positional
filter and a 128-bit sketch prune most candidates inside the join; the rest are verified against the full sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.buckets import (
    PairPredicate,
    Matcher,
    ExactVerifier,
    find_similar_pairs,
)
from stallwatch.operators.frames import with_evaluated
from stallwatch.operators.joins import lookup_join
from stallwatch.workspace import materialize

# `reach` is an upper bound on a set's overlap with another set whose first shared tokens are those of the bucket.
# Two sets in a bucket with the same `skipped` token are already compared in another bucket.
_ITEM_FIELDS = (
    "id",
    "key",
    "size",
    "private",
    "sketch_low",
    "sketch_high",
    "place",
    "reach",
    "skipped",
)


def find_similar_sets(
    sets: DataFrame, min_similarity: float, can_represent: PairPredicate | None = None
) -> DataFrame:
    """Return the pairs `a`, `b` of sets in the same scope whose `similarity` is at least `min_similarity`.

    `sets` has an `id` (see `operators.buckets`), a unique bigint `key`, a `scope` and distinct `tokens`, and
    is read several times. `a` and `b` are structs of `id` and `key`.
    """
    limit = Fraction(str(min_similarity))
    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    min_overlap_ratio = limit / (1 + limit)

    def meets_threshold(overlap: Column, a_size: Column, b_size: Column) -> Column:
        return (
            overlap * min_overlap_ratio.denominator
            >= (a_size + b_size) * min_overlap_ratio.numerator
        )

    def passes_positional_filter(a: Column, b: Column) -> Column:
        is_duplicate_pair = (a["skipped"] == b["skipped"]).eqNullSafe(True)
        return (
            meets_threshold(F.least(a["reach"], b["reach"]), a["size"], b["size"])
            & ~is_duplicate_pair
        )

    def passes_sketch_filter(a: Column, b: Column) -> Column:
        min_difference = a["private"] + b["private"]
        for sketch_field in ("sketch_low", "sketch_high"):
            min_difference += F.bit_count(a[sketch_field].bitwiseXOR(b[sketch_field]))
        return meets_threshold(
            F.shiftright(a["size"] + b["size"] - min_difference, 1),
            a["size"],
            b["size"],
        )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        pairs = candidates.selectExpr(
            "struct(a.id, a.key) AS a", "struct(b.id, b.key) AS b"
        ).distinct()
        for side in "ab":
            full_sets = sets.selectExpr(
                "key", f"scope AS {side}_scope", f"tokens AS {side}_tokens"
            )
            pairs = lookup_join(
                pairs.withColumn("key", F.col(f"{side}.key")), full_sets, ["key"]
            )
        pairs = pairs.filter("a_scope = b_scope")
        pairs = with_evaluated(
            pairs, shared=F.size(F.array_intersect("a_tokens", "b_tokens"))
        )
        overlap = F.col("shared")
        a_size = F.size("a_tokens")
        b_size = F.size("b_tokens")
        similarity = overlap / (a_size + b_size - overlap)
        return pairs.filter(meets_threshold(overlap, a_size, b_size)).select(
            "a", "b", similarity.alias("similarity")
        )

    def attach_full_sets(hot_entries: DataFrame) -> DataFrame:
        full_sets = sets.selectExpr("key", "struct(scope, tokens) AS evidence")
        enriched = lookup_join(
            hot_entries.withColumn("key", F.col("item.key")), full_sets, ["key"]
        )
        return enriched.withColumn(
            "item", F.col("item").withField("evidence", F.col("evidence"))
        ).drop(*full_sets.columns)

    def passes_exact_check(a: Column, b: Column) -> Column:
        a_set, b_set = a["evidence"], b["evidence"]
        overlap = F.size(F.array_intersect(a_set["tokens"], b_set["tokens"]))
        return F.when(
            a_set["scope"] == b_set["scope"],
            meets_threshold(overlap, a["size"], b["size"]),
        )

    sorted_sets = materialize(
        _sort_tokens_by_frequency(sets).filter(
            F.size("rarest_first") >= _min_overlap(limit)
        )
    )

    def refine_buckets(hot_entries: DataFrame) -> DataFrame:
        items = hot_entries.selectExpr("bucket AS parent", "item.*")
        return _entries(
            materialize(
                lookup_join(items, sorted_sets.select("key", "rarest_first"), ["key"])
            ),
            limit,
        )

    initial_items = sorted_sets.selectExpr(
        "*",
        "0L AS parent",
        "-1 AS place",
        "size(rarest_first) AS reach",
        "NULL AS skipped",
    )
    entries = _entries(initial_items, limit).drop("parent")
    matcher = Matcher(
        passes_sketch_filter,
        verify_candidates,
        refine_buckets,
        passes_positional_filter,
        ExactVerifier(attach_full_sets, passes_exact_check),
    )
    return find_similar_pairs(entries, matcher, can_represent)


def _min_overlap(ratio: Fraction) -> Column:
    return F.expr(
        f"int((size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's shared tokens, rarest first and as a sketch, and its count of unshared (`private`) tokens."""
    postings = sets.select("key", "scope", F.explode("tokens").alias("token"))
    postings = postings.select("key", F.xxhash64("scope", "token").alias("token"))
    # Pack each token's log-scaled frequency into the high bits, so that a numeric sort puts the rarest first.
    rank_sql = "shiftleft(bigint(32 * log2(count)), 52) | shiftrightunsigned(token, 12) AS rank"
    ranks = (
        postings.groupBy("token")
        .count()
        .filter("count > 1")
        .selectExpr("token", rank_sql)
    )
    shared_tokens = (
        lookup_join(postings, ranks, ["token"])
        .repartition("key")
        .groupBy("key")
        .agg(
            F.expr("sort_array(collect_list(rank)) AS rarest_first"),
            F.expr(
                "bit_xor(shiftleft(1L - bit_get(rank, 6), int(rank & 63))) AS sketch_low"
            ),
            F.expr(
                "bit_xor(shiftleft(0L + bit_get(rank, 6), int(rank & 63))) AS sketch_high"
            ),
        )
    )
    sizes = sets.select("key", "id", F.size("tokens").alias("size"))
    return shared_tokens.join(sizes, "key").withColumn(
        "private", F.expr("size - size(rarest_first)")
    )


def _entries(placed: DataFrame, limit: Fraction) -> DataFrame:
    """Emit a bucket entry for each token after position `place` that could be the next shared with a similar set.

    Each skipped token reduces `reach` by one. Skipping all remaining tokens, which is only possible for very
    small sets, maps to the bucket for pairs with no further shared tokens.
    """
    remaining_tokens = F.expr("greatest(size(rarest_first) - place - 1, 0)")
    skip_counts = F.sequence(
        F.lit(0), F.least(F.col("reach") - _min_overlap(limit), remaining_tokens)
    )
    last_skipped = F.expr(
        "if(passed_over > 0, get(rarest_first, place + passed_over), skipped)"
    )
    exploded = placed.withColumn("passed_over", F.explode(skip_counts)).withColumns(
        {
            "place": F.expr("place + passed_over + 1"),
            "reach": F.expr("reach - passed_over"),
            "skipped": last_skipped,
        }
    )
    # Matching an equal or larger set requires more overlap, so the smaller set of a pair probes with a shorter prefix.
    probe = F.col("reach") >= _min_overlap(2 * limit / (1 + limit))
    bucket = F.xxhash64("parent", F.get("rarest_first", "place"))
    return exploded.select(
        "parent",
        bucket.alias("bucket"),
        F.struct(*_ITEM_FIELDS).alias("item"),
        probe.alias("probe"),
    )
