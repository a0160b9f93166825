"""Lookups, feeds and funnel reports for moderators and product teams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwatch.plans import changes, engagement, risk_records, serving
from stallwatch.queries import defaults, warehouse
from stallwatch.sources.dataset import read_table, stream_table
from stallwatch.streaming.dashboards import Funnel
from stallwatch.workspace import allocate_folder


def listing_risk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest record on the risk topic, falling back to its latest stored risk event."""
    cached_risk = risk_records.get_latest_per_listing(
        risk_records.parse_risk_records(read_table(spark, data_dir, "raw_lake"))
    )
    return serving.listing_risk(cached_risk, read_table(spark, data_dir, "risk_events"))


def seller_health_live(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.LIVE_AS_OF
) -> DataFrame:
    """Enrich the seller health mart with each seller's new listings in the last ten minutes."""
    new_listings = changes.decode(read_table(spark, data_dir, "topic_messages")).filter(
        changes.IS_NEW_LISTING
    )
    return serving.build_live_seller_health(
        warehouse.mart_seller_health(spark, data_dir), new_listings, as_of
    )


def risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary trust metrics."""
    return serving.risk_totals(read_table(spark, data_dir, "risk_events"))


def recent_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feeds of the 50 latest risk events, overall and per status."""
    return serving.build_event_feeds(read_table(spark, data_dir, "risk_events"))


def latest_review_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moderation queue: the 20 latest events with status REVIEW."""
    return serving.review_queue(read_table(spark, data_dir, "risk_events"))


def top_velocity_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 sellers with the most velocity alerts."""
    return serving.get_top_velocity_sellers(read_table(spark, data_dir, "risk_events"))


def funnel_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.WAREHOUSE_AS_OF
) -> DataFrame:
    """Summarize the funnel per category over the last seven days."""
    return serving.summarize_funnel(
        warehouse.mart_marketplace_funnel(spark, data_dir), as_of.date()
    )


def location_lead_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.WAREHOUSE_AS_OF
) -> DataFrame:
    """Rank locations by the past week's view-to-lead rate, lowest first."""
    return serving.rank_locations_by_lead_rate(
        warehouse.mart_marketplace_funnel(spark, data_dir), as_of.date()
    )


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exported interactions and return the daily funnel per category and location."""
    interactions = stream_table(spark, data_dir, "listing_interactions")
    listings = read_table(spark, data_dir, "listings")
    return (
        Funnel(interactions, allocate_folder(spark, "funnel"), listings).drain().read()
    )


def leads_by_risk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily buyer interactions by the listing's risk status at the time of the interaction."""
    interactions = read_table(spark, data_dir, "listing_interactions")
    return engagement.count_interactions_by_risk_status(
        interactions, read_table(spark, data_dir, "risk_events")
    )


def listing_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's conversion metrics from first view to first lead."""
    interactions = read_table(spark, data_dir, "listing_interactions")
    return engagement.compute_listing_conversion(
        read_table(spark, data_dir, "listings"), interactions
    )


def active_listings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listings with any interaction, per day and trailing week."""
    return engagement.active_listings(
        read_table(spark, data_dir, "listing_interactions")
    )


def hot_listings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: listings with a disproportionate share of a day's interactions."""
    return engagement.find_hot_listings(
        read_table(spark, data_dir, "listing_interactions")
    )
