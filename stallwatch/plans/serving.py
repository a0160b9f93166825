"""Serving-layer lookups, feeds and summaries for moderators and product teams."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.functions import times
from stallwatch.functions.rounding import rounded_ratio
from stallwatch.functions.scoring import has_any_flag
from stallwatch.operators.frames import last_per_key, ranked_top, sum_columns, union_all
from stallwatch.operators.joins import lookup_join
from stallwatch.plans.marts import FUNNEL_STEPS, with_lead_rate
from stallwatch.workspace import materialize

ANY_STATUS = "ALL"


def _cast_for_serving(risk_events: DataFrame) -> DataFrame:
    casts = {
        "risk_score": F.expr("double(risk_score)"),
        "latency_ms": F.expr("bigint(latency_ms)"),
    }
    return risk_events.withColumns(casts)


def listing_risk(cached: DataFrame, risk_events: DataFrame) -> DataFrame:
    """Return each listing's `cached` risk record, falling back to its latest stored risk event."""
    columns = ["listing_id", "risk_score", "flags", "status", "latency_ms"]
    stored = _cast_for_serving(risk_events).selectExpr(
        *columns, "false AS from_cache", "processed_at", "risk_event_id"
    )
    candidates = union_all([stored, cached.selectExpr(*columns, "true AS from_cache")])
    latest = last_per_key(
        candidates, ["listing_id"], ["from_cache", "processed_at", "risk_event_id"]
    )
    return latest.select(*columns, "from_cache")


def build_live_seller_health(
    mart_seller_health: DataFrame, new_listings: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich the seller health mart with a count of `new_listings` from Kafka created in the last ten minutes."""
    window_start = times.timestamp_literal(
        as_of - timedelta(seconds=rules.VELOCITY_WINDOW_SECONDS)
    )
    recent_counts = (
        new_listings.filter(
            (F.col("kafka_ts_ms") <= times.to_epoch_ms(as_of))
            & (F.col("created_at") > window_start)
        )
        .groupBy("seller_id")
        .agg(F.count_distinct("listing_id").alias("live_listings_last_10m"))
    )
    return mart_seller_health.join(recent_counts, "seller_id", "left").fillna(
        0, ["live_listings_last_10m"]
    )


def risk_totals(risk_events: DataFrame) -> DataFrame:
    """Return the total, REVIEW and WATCH event counts and the near-duplicate text rate."""
    duplicate_count = F.count_if(has_any_flag(F.col("flags"), "near_duplicate"))
    return risk_events.agg(
        F.expr("count(*) AS scored"),
        F.expr("count_if(status = 'REVIEW') AS review"),
        F.expr("count_if(status = 'WATCH') AS watch"),
        rounded_ratio(duplicate_count, F.count("*"), 4).alias("duplicate_rate"),
    )


def get_latest_events(
    risk_events: DataFrame,
    status: str = ANY_STATUS,
    limit: int = 50,
    rank_col: str = "feed_rank",
) -> DataFrame:
    """Return the `limit` most recently processed risk events matching `status`, ranked latest first."""
    matching = (
        risk_events
        if status == ANY_STATUS
        else risk_events.filter(F.col("status") == status)
    )
    latest = ranked_top(
        matching, [F.desc("processed_at"), F.desc("risk_event_id")], limit, rank_col
    )
    return _cast_for_serving(latest).select(
        rank_col,
        "listing_id",
        "seller_id",
        "risk_score",
        "flags",
        "status",
        "latency_ms",
        "processed_at",
    )


def build_event_feeds(
    risk_events: DataFrame,
    status_filters: Sequence[str] = (ANY_STATUS, *rules.STATUSES),
    limit: int = 50,
) -> DataFrame:
    """Union the results of `get_latest_events` for each status filter."""
    return union_all(
        get_latest_events(risk_events, status, limit).select(
            F.lit(status).alias("status_filter"), "*"
        )
        for status in status_filters
    )


def review_queue(risk_events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest events that need moderator review, with flags as a comma-separated string."""
    queue = get_latest_events(risk_events, "REVIEW", limit, "queue_rank")
    return queue.withColumn("flags", F.array_join("flags", ", ")).drop("status")


def get_top_velocity_sellers(risk_events: DataFrame, limit: int = 15) -> DataFrame:
    """Return the sellers with the most velocity alerts, along with each seller's latest alert time."""
    alerts = (
        risk_events.filter(F.array_contains("flags", "seller_velocity"))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("velocity_alerts"),
            F.max("processed_at").alias("last_alert"),
        )
    )
    top_sellers = ranked_top(
        alerts, [F.desc("velocity_alerts"), F.asc("seller_id")], limit, "seller_rank"
    )
    return top_sellers.select(
        "seller_id", "seller_rank", "velocity_alerts", "last_alert"
    )


def _filter_recent_days(funnel: DataFrame, today: date, days: int) -> DataFrame:
    return funnel.filter(F.col("activity_date") >= today - timedelta(days=days))


def summarize_funnel(funnel: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Aggregate the marketplace funnel by category over the last `days` days."""
    recent = _filter_recent_days(funnel, today, days)
    return with_lead_rate(
        recent.groupBy("category").agg(*sum_columns("listings_created", *FUNNEL_STEPS))
    )


def rank_locations_by_lead_rate(
    funnel: DataFrame, today: date, days: int = 7
) -> DataFrame:
    """Rank locations by ascending view-to-lead rate over the last `days` days. Ties share a rank."""
    recent = _filter_recent_days(funnel, today, days).filter("location IS NOT NULL")
    rates = materialize(
        with_lead_rate(
            recent.groupBy("location")
            .agg(*sum_columns("views", "leads"))
            .filter("views > 0")
        )
    )
    # The unpartitioned window runs in one task, so rank the distinct four-decimal rates instead of every location.
    preceding_count = F.sum("count").over(Window.orderBy("view_to_lead_rate")) - F.col(
        "count"
    )
    rate_counts = rates.groupBy("view_to_lead_rate").count()
    ranks = rate_counts.select(
        "view_to_lead_rate", (preceding_count + 1).cast("int").alias("rate_rank")
    )
    return lookup_join(rates, ranks, ["view_to_lead_rate"])
