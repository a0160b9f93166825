"""Batch detection of duplicate and near-duplicate listing text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.functions import text
from stallwatch.operators.buckets import Matcher, is_earlier, find_similar_pairs
from stallwatch.operators.frames import with_evaluated
from stallwatch.operators.jaccard import find_similar_sets
from stallwatch.operators.joins import broadcast_if_small, lookup_join
from stallwatch.session import get_setting
from stallwatch.workspace import materialize

# Identifies a listing with a struct that sorts by creation time.
LISTING_SORT_KEY = "struct(created_at, listing_id, seller_id)"


def _with_words(listings: DataFrame) -> DataFrame:
    return with_evaluated(listings, words=text.listing_words())


def listing_shingles(listings: DataFrame) -> DataFrame:
    """Return each listing's sorted set of three-word shingles, used to compare texts."""
    shingled = _with_words(listings).withColumn(
        "shingles", F.sort_array(text.shingles(F.col("words")))
    )
    return shingled.selectExpr(
        "listing_id",
        "size(words) AS word_count",
        "size(shingles) AS shingle_count",
        "shingles",
    )


def _with_minhash(df: DataFrame, hashes: Column) -> DataFrame:
    signatures = df.withColumn("signature", text.signature(hashes))
    return signatures.withColumn("band_keys", text.band_keys(F.col("signature")))


def with_signature(listings: DataFrame) -> DataFrame:
    """Add the MinHash `signature` of each listing's text, and its `band_keys`."""
    return _with_minhash(_with_words(listings), text.shingle_hashes(F.col("words")))


def build_text_index(listings: DataFrame) -> DataFrame:
    """Build a MinHash LSH index for finding candidate duplicates without rereading the text."""
    return with_signature(listings).select(
        "listing_id", "category", "signature", "band_keys"
    )


class ListingTexts:
    """Listing texts with at least one word, deduplicated within each category before any comparison."""

    def __init__(self, listings: DataFrame):
        tokens = F.sort_array(text.shingle_hashes(F.col("words")))
        tokenized = (
            _with_words(listings).filter("size(words) > 0").withColumn("tokens", tokens)
        )
        texts = materialize(
            tokenized.selectExpr(
                f"{LISTING_SORT_KEY} AS listing",
                "category AS scope",
                "tokens",
                "xxhash64(category, tokens) AS digest_low",
                "xxhash64(tokens, category, 1) AS digest_high",
            )
        )
        digest_cols = ["digest_low", "digest_high"]
        # Find duplicated texts, using the earliest listing as `id`. Only digests are shuffled for this.
        text_counts = texts.groupBy(*digest_cols).agg(
            F.min("listing").alias("id"), F.count("*").alias("copies")
        )
        self._copied = broadcast_if_small(text_counts.filter("copies > 1"))
        self._copies = lookup_join(
            texts.select(*digest_cols, "listing"), self._copied, digest_cols
        ).drop(*digest_cols)
        earliest = lookup_join(texts, self._copied, digest_cols, "left").filter(
            "id IS NULL OR id = listing"
        )
        distinct = earliest.selectExpr(
            "listing AS id", "listing.listing_id AS key", "scope", "tokens"
        )
        self._distinct = materialize(distinct)

    def links(self, min_similarity: float = rules.MIN_TEXT_SIMILARITY) -> DataFrame:
        """Return enough (`earlier`, `later`) edges to connect each cluster of duplicate listings.

        Every duplicate of an earlier listing is `later` in some edge, but n exact duplicates yield only n - 1 edges.
        """
        similar_pairs = find_similar_sets(self._distinct, min_similarity, is_earlier)
        exact_pairs = self._copies.filter("listing != id").selectExpr(
            "id AS earlier", "listing AS later"
        )
        return similar_pairs.selectExpr("a.id AS earlier", "b.id AS later").unionByName(
            exact_pairs
        )

    def near_duplicates(self) -> DataFrame:
        """Return all listing pairs whose shingle sets meet the threshold, with their exact Jaccard similarity."""
        return self._listing_pairs(
            find_similar_sets(self._distinct, rules.MIN_TEXT_SIMILARITY)
        ).selectExpr(
            "earlier.listing_id AS earlier_id",
            "later.listing_id AS later_id",
            "similarity",
            "earlier.seller_id = later.seller_id AS same_seller",
        )

    def candidates(self) -> DataFrame:
        """Return all listing pairs that share an LSH band, with the similarity estimated from their signatures."""
        signatures = materialize(
            _with_minhash(self._distinct, F.col("tokens")).drop("tokens")
        )

        def estimate_similarity(candidates: DataFrame) -> DataFrame:
            pairs = candidates.selectExpr("a.id AS a_key", "b.id AS b_key").distinct()
            for side in "ab":
                signature_lookup = signatures.selectExpr(
                    f"key AS {side}_key", f"struct(id, signature) AS {side}"
                )
                pairs = lookup_join(pairs, signature_lookup, [f"{side}_key"])
            return pairs.withColumn(
                "similarity",
                text.estimate_jaccard(F.col("a.signature"), F.col("b.signature")),
            )

        def previous_bands_differ(a: Column, b: Column) -> Column:
            """Check that neither of the two preceding bands matches, since near-duplicates share most bands."""
            return ~F.greatest(
                *(a[name] == b[name] for name in previous_bands)
            ).eqNullSafe(True)

        previous_bands = {
            f"before_{offset}": F.get("band_keys", F.col("band") - offset)
            for offset in (1, 2)
        }
        bands = signatures.select(
            "*", F.posexplode("band_keys").alias("band", "band_key")
        ).withColumns(previous_bands)
        entries = bands.select(
            F.xxhash64("scope", "band", "band_key").alias("bucket"),
            F.struct(F.col("key").alias("id"), *previous_bands).alias("item"),
            F.lit(True).alias("probe"),
        )
        text_pairs = find_similar_pairs(
            entries,
            Matcher(
                lambda a, b: F.lit(True),
                estimate_similarity,
                meet_here=previous_bands_differ,
            ),
        )
        return self._listing_pairs(text_pairs).selectExpr(
            "earlier.listing_id AS earlier_id",
            "later.listing_id AS later_id",
            "similarity AS estimated_similarity",
        )

    def _listing_pairs(self, text_pairs: DataFrame) -> DataFrame:
        """Expand pairs of distinct texts, and each group of exact duplicates, into listing pairs.

        The join is salted by `slice`, so that the pairs of a large duplicate group are written by many tasks.
        """
        num_slices = F.ceil(
            F.col("copies") / get_setting(text_pairs.sparkSession, "bucketRows")
        )
        duplicates = materialize(
            self._copies.select(
                "id",
                "listing",
                F.pmod(F.xxhash64("listing"), num_slices).alias("slice"),
            )
        )
        pairs = text_pairs.selectExpr(
            "a.id AS a", "b.id AS b", "similarity", "false AS same_text"
        ).unionByName(
            self._copied.selectExpr(
                "id AS a", "id AS b", "1D AS similarity", "true AS same_text"
            )
        )
        salted_keys = duplicates.select("id", "slice").distinct()
        for side in "ab":
            salted_pairs = lookup_join(
                pairs.withColumn("id", F.col(side)), salted_keys, ["id"], "left"
            )
            pairs = lookup_join(
                salted_pairs, duplicates, ["id", "slice"], "left"
            ).withColumn(side, F.coalesce("listing", side))
            pairs = pairs.drop("id", "slice", "listing")
        return pairs.filter("a < b OR NOT same_text").selectExpr(
            "least(a, b) AS earlier", "greatest(a, b) AS later", "similarity"
        )
