"""Batch scoring of a full database export, without replaying the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import times
from stallwatch.operators.frames import union_all
from stallwatch.operators.joins import lookup_join
from stallwatch.plans.risk_records import with_flags_and_score
from stallwatch.rules import Limits
from stallwatch.tasks import Tasks
from stallwatch.trust import prices, velocity
from stallwatch.trust.phones import find_shared_phone_sellers
from stallwatch.trust.photos import build_photo_edges
from stallwatch.trust.texts import ListingTexts
from stallwatch.workspace import materialize


def score_listings(
    listings: DataFrame,
    sellers: DataFrame,
    benchmarks: DataFrame,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compute each listing's flags, score and status relative to the listings created before it.

    Text similarity is computed exactly. Price churn is not evaluated because an export has no edit history.
    """

    def flag_duplicate_texts() -> DataFrame:
        edges = ListingTexts(listings).links(limits.min_text_similarity)
        return edges.selectExpr("later.listing_id", "'near_duplicate' AS flag")

    def flag_duplicate_photos() -> DataFrame:
        edges = build_photo_edges(listings, limits.max_photo_distance)
        return edges.selectExpr("later.listing_id", "'duplicate_image' AS flag")

    def flag_seller_velocity() -> DataFrame:
        high_velocity = velocity.compute_velocity_by_creation_time(
            listings, limits
        ).filter("is_velocity")
        return high_velocity.selectExpr("listing_id", "'seller_velocity' AS flag")

    def flag_price_outliers() -> DataFrame:
        created_us = times.epoch_us(F.col("created_at")).alias("created")
        price_history = listings.select(
            "listing_id", *prices.PEER_GROUP_KEY, "price", created_us
        )
        comparisons = [
            prices.compare_to_benchmark(listings, benchmarks, limits),
            prices.compare_to_rolling_median(
                price_history, ["created", "listing_id"], limits
            ),
        ]
        return union_all(
            df.selectExpr("listing_id", "price_flag AS flag") for df in comparisons
        ).dropna()

    def flag_shared_phones() -> DataFrame:
        shared_phone_listings = lookup_join(
            listings, find_shared_phone_sellers(sellers), ["seller_id"], "semi"
        )
        return shared_phone_listings.selectExpr("listing_id", "'shared_phone' AS flag")

    with Tasks(listings.sparkSession) as tasks:
        signals = (
            flag_duplicate_texts,
            flag_duplicate_photos,
            flag_seller_velocity,
            flag_price_outliers,
            flag_shared_phones,
        )
        futures = [
            tasks.submit(lambda func: materialize(func()), signal) for signal in signals
        ]
    flags = union_all(future.result() for future in futures)
    return with_flags_and_score(
        listings.select("listing_id", "seller_id"), flags, ["listing_id"], limits
    )
