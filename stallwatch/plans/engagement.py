"""Buyer engagement metrics.

The interactions table is the largest and can be heavily skewed: one listing may account for a third of its rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import times
from stallwatch.operators.frames import sum_columns, union_all
from stallwatch.operators.joins import lookup_join
from stallwatch.operators.timeline import Timeline
from stallwatch.plans.marts import FUNNEL_KEY, FUNNEL_STEPS, build_funnel_aggregates
from stallwatch.workspace import materialize

_ACTIVITY_DATE = "date(created_at) AS activity_date"


def build_daily_funnel(interactions: DataFrame, listings: DataFrame) -> DataFrame:
    """Count views, favorites and leads by day, category and location, pre-aggregating per listing before the join."""
    daily_counts = interactions.groupBy("listing_id", F.expr(_ACTIVITY_DATE)).agg(
        *build_funnel_aggregates()
    )
    return (
        daily_counts.join(listings, "listing_id")
        .groupBy(*FUNNEL_KEY)
        .agg(*sum_columns(*FUNNEL_STEPS))
    )


def count_interactions_by_risk_status(
    interactions: DataFrame, risk_events: DataFrame
) -> DataFrame:
    """Count daily interactions by the listing's risk status at interaction time, using an as-of join."""
    status_events = risk_events.select(
        "listing_id",
        times.epoch_us(F.col("processed_at")).alias("at"),
        F.lit(0).alias("is_interaction"),
        F.col("risk_event_id").alias("id"),
        F.col("status").alias("new_status"),
    )
    interaction_events = interactions.select(
        "listing_id",
        times.epoch_us(F.col("created_at")).alias("at"),
        F.lit(1).alias("is_interaction"),
        F.col("interaction_id").alias("id"),
        "interaction_type",
        F.expr(_ACTIVITY_DATE),
    )
    events = union_all([status_events, interaction_events])
    timeline = Timeline(events, ["listing_id"], ["at", "is_interaction", "id"])
    return (
        timeline.latest(events, status=F.col("new_status"))
        .filter("is_interaction = 1")
        .fillna("UNSCORED", ["status"])
        .groupBy("activity_date", "status", "listing_id")
        .agg(F.count("*").alias("interactions"), *build_funnel_aggregates())
        .groupBy("activity_date", "status")
        .agg(
            *sum_columns("interactions", *FUNNEL_STEPS), F.count("*").alias("listings")
        )
    )


def compute_listing_conversion(
    listings: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute each listing's first view and first lead times, and the number of views before the first lead.

    Leads are rare, so they are aggregated first; the views then need only one join and one aggregation.
    """

    def get_interactions_since_listed(
        interaction_type: str, listing_lookup: DataFrame
    ) -> DataFrame:
        events = interactions.filter(
            F.col("interaction_type") == interaction_type
        ).select("listing_id", "created_at")
        return lookup_join(events, listing_lookup, ["listing_id"]).filter(
            "created_at >= listed_at"
        )

    listing_times = listings.selectExpr("listing_id", "created_at AS listed_at")
    lead_stats = (
        get_interactions_since_listed("lead", listing_times)
        .groupBy("listing_id")
        .agg(F.expr("count(*) AS leads"), F.expr("min(created_at) AS first_lead_at"))
    )
    with_leads = materialize(listing_times.join(lead_stats, "listing_id", "left"))
    view_stats = (
        get_interactions_since_listed("view", with_leads)
        .groupBy("listing_id")
        .agg(
            F.expr("count(*) AS views"),
            F.expr("min(created_at) AS first_view_at"),
            F.expr("count_if(created_at < first_lead_at) AS early_views"),
        )
    )
    return with_leads.join(view_stats, "listing_id", "left").selectExpr(
        "listing_id",
        "zeroifnull(views) AS views",
        "zeroifnull(leads) AS leads",
        "first_view_at",
        "first_lead_at",
        "(first_lead_at - listed_at) div INTERVAL 1 SECOND AS seconds_to_first_lead",
        "nvl2(first_lead_at, zeroifnull(early_views), NULL) AS views_before_first_lead",
    )


def active_listings(
    interactions: DataFrame, window_days: int = 7, log_sketch_size: int = 14
) -> DataFrame:
    """Estimate the number of distinct listings with an interaction, per day and over the trailing `window_days`.

    Each day is aggregated into one theta sketch (about 1% error by default), and these are unioned for each
    window. A theta sketch depends only on the set of input values, so row order and duplicates don't affect it.
    """
    daily_sketches = interactions.groupBy(F.expr(_ACTIVITY_DATE)).agg(
        F.count("*").alias("interactions"),
        F.theta_sketch_agg("listing_id", log_sketch_size).alias("sketch"),
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("activity_date", "days_later").alias("activity_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("interactions"))).alias("interactions"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("sketch"))).alias(
                "active_listings"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", log_sketch_size)).alias(
                f"active_listings_{window_days}d"
            ),
        )
        .filter("interactions IS NOT NULL")
    )


def find_hot_listings(interactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find listings with at least `min_share` of a day's interactions, using one frequent-items sketch per day.

    The sketch is sized to keep the error below a quarter of `min_share` for any row order. A threshold of
    0.75 * `min_share` therefore gives no false negatives, and no false positives below half of `min_share`.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(12 / min_share)
    daily_top_k = interactions.groupBy(F.expr(_ACTIVITY_DATE)).agg(
        F.expr("count(*) AS day_interactions"),
        F.expr(f"approx_top_k(listing_id, {top_k}, {max_items_tracked}) AS top"),
    )
    return daily_top_k.selectExpr(
        "activity_date",
        "inline(top) AS (listing_id, estimated_interactions)",
        "day_interactions",
    ).filter(
        F.col("estimated_interactions") >= 0.75 * min_share * F.col("day_interactions")
    )
