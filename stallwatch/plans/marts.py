"""Data marts that serve dashboards and lookups.

Facts are pre-aggregated to one row per listing or seller before any join, so hot keys such as a high-traffic
listing or a high-volume agency don't cause join skew.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import rules, schemas
from stallwatch.functions import times
from stallwatch.functions.rounding import score_to_decimal, rounded_ratio
from stallwatch.functions.scoring import has_any_flag
from stallwatch.operators import quantiles
from stallwatch.operators.frames import sum_columns, union_all

HEALTH_STATUSES = ("healthy", "watch", "at_risk")
FUNNEL_STEPS = tuple(
    f"{interaction_type}s" for interaction_type in schemas.INTERACTION_TYPES
)
FUNNEL_KEY = ("activity_date", "category", "location")

# Partial aggregates by hour and latency `value`, from which all hourly trust metrics are derived.
TRUST_SUMS_SCHEMA = """metric_hour timestamp_ntz, value bigint, weight bigint, listings_scored bigint, flagged bigint,
    review bigint, with_flags bigint, near_duplicates bigint, price_anomalies bigint, velocity_alerts bigint,
    shared_phone_alerts bigint, with_score bigint, score_sum decimal(32,15)"""


def build_funnel_aggregates() -> list[Column]:
    """Return aggregate expressions that count interactions for each of the `FUNNEL_STEPS`."""
    return [
        F.expr(f"count_if(interaction_type = '{name}') AS {name}s")
        for name in schemas.INTERACTION_TYPES
    ]


def with_lead_rate(funnel: DataFrame) -> DataFrame:
    """Add `view_to_lead_rate`, which is null when there are no views."""
    return funnel.withColumn(
        "view_to_lead_rate", rounded_ratio(F.col("leads"), F.col("views"), 4)
    )


def mart_seller_health(
    dim_seller: DataFrame,
    dim_listing: DataFrame,
    fact_risk_events: DataFrame,
    fact_listing_interactions: DataFrame,
) -> DataFrame:
    """Compute each active seller's listing, alert and lead counts, and a health score from 0 to 1.

    The score starts at 1 and is reduced by the fraction of the seller's events under review, by 0.1 per velocity
    alert (up to three), and by 0.2 for a shared phone number.
    """
    lead_counts = (
        fact_listing_interactions.filter("interaction_type = 'lead'")
        .groupBy("listing_id")
        .count()
    )
    listing_stats = (
        dim_listing.join(lead_counts, "listing_id", "left")
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS listings_total"),
            F.expr("count_if(NOT is_deleted) AS active_listings"),
            F.expr("count_if(is_deleted) AS deleted_listings"),
            F.expr("sum(count) AS leads"),
        )
    )
    risk_stats = fact_risk_events.groupBy("seller_id").agg(
        F.expr("count(*) AS events"),
        F.expr("count_if(status = 'REVIEW') AS review_events"),
        F.expr("count_if(is_seller_velocity) AS velocity_alerts"),
        F.expr(
            "count_if(is_near_duplicate OR is_duplicate_image) AS duplicate_listings"
        ),
        rounded_ratio(
            F.sum(score_to_decimal(F.col("risk_score"))), F.count("risk_score"), 3
        ).alias("avg_risk_score"),
    )
    metric_columns = [
        "listings_total",
        "active_listings",
        "deleted_listings",
        "review_events",
        "velocity_alerts",
        "duplicate_listings",
        "avg_risk_score",
        "leads",
    ]
    event_count = F.expr("greatest(events, 1)")
    base_tenths = F.expr(
        "10 - least(velocity_alerts, 3) - if(phone_shared_accounts > 1, 2, 0)"
    )
    health_score = rounded_ratio(
        F.greatest(base_tenths * event_count - 10 * F.col("review_events"), F.lit(0)),
        10 * event_count,
        3,
    )
    health_status = F.expr(
        "if(health_score >= 0.8, 'healthy', if(health_score >= 0.5, 'watch', 'at_risk'))"
    )
    return (
        dim_seller.join(listing_stats, "seller_id", "left")
        .join(risk_stats, "seller_id", "left")
        .fillna(0, metric_columns)
        .withColumn("health_score", health_score)
        .select(
            "seller_id",
            "seller_name",
            "seller_type",
            "phone_shared_accounts",
            *metric_columns,
            "health_score",
        )
        .withColumn("health_status", health_status)
    )


def mart_listing_quality(
    dim_listing: DataFrame,
    fact_listing_interactions: DataFrame,
    fact_risk_events: DataFrame,
    as_of: datetime,
    stale_days: int = 21,
    min_views: int = 3,
) -> DataFrame:
    """Compute each active listing's age, 7-day engagement, latest risk and quality band.

    A listing with no interactions has an unknown view count, so `is_stale` is null once its last update is more
    than `stale_days` old.
    """
    is_recent = F.col("created_at") >= times.timestamp_literal(
        as_of - timedelta(days=7)
    )
    engagement = fact_listing_interactions.groupBy("listing_id").agg(
        F.count_if(is_recent & (F.col("interaction_type") == "view")).alias("views_7d"),
        F.count_if(is_recent & (F.col("interaction_type") == "lead")).alias("leads_7d"),
        F.max("created_at").alias("last_interaction_at"),
    )
    latest_risk = (
        fact_risk_events.filter("event_ts IS NOT NULL")
        .groupBy("listing_id")
        .agg(
            F.expr(
                "max_by(struct(risk_score, status), struct(event_ts, risk_event_id)) AS risk"
            )
        )
    )

    def days_since(column: str) -> str:
        return f"bigint(datediff(DATE '{as_of.date()}', date({column})))"

    quality_band = (
        F.when(F.col("risk_status") == "REVIEW", "poor")
        .when(F.col("is_stale"), "stale")
        .when(F.col("leads_7d") > 0, "good")
        .otherwise("ok")
    )
    return (
        dim_listing.filter("NOT is_deleted")
        .join(engagement, "listing_id", "left")
        .join(latest_risk, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "seller_id",
            "category",
            "subcategory",
            "location",
            "current_price",
            "created_at",
            "updated_at",
            "price_changes",
            f"{days_since('created_at')} AS days_since_created",
            f"{days_since('updated_at')} AS days_since_update",
            "zeroifnull(views_7d) AS views_7d",
            "zeroifnull(leads_7d) AS leads_7d",
            "last_interaction_at",
            "risk.risk_score AS latest_risk_score",
            "coalesce(risk.status, 'UNSCORED') AS risk_status",
            f"{days_since('updated_at')} > {stale_days} AND views_7d < {min_views} AS is_stale",
        )
        .withColumn("quality_band", quality_band)
    )


def mart_marketplace_funnel(
    dim_listing: DataFrame, fact_listing_interactions: DataFrame
) -> DataFrame:
    """Count new listings, views, favorites and leads by day, category and location.

    When the date, category or location is null, new listings and interactions are reported in separate rows.
    """
    daily_groups = fact_listing_interactions.groupBy(
        "listing_id", F.col("interaction_date").alias("activity_date")
    )
    engagement = daily_groups.agg(*build_funnel_aggregates()).join(
        dim_listing.select("listing_id", "category", "location"), "listing_id"
    )
    new_listings = dim_listing.selectExpr(
        "date(created_at) AS activity_date",
        "category",
        "location",
        "1 AS listings_created",
    )
    null_key_group = F.expr(
        "if(activity_date IS NULL OR category IS NULL OR location IS NULL, listings_created, NULL) AS apart"
    )
    funnel = (
        union_all([new_listings, engagement])
        .groupBy(*FUNNEL_KEY, null_key_group)
        .agg(*sum_columns("listings_created", *FUNNEL_STEPS))
    )
    return with_lead_rate(funnel.drop("apart"))


def to_trust_sums(risk_events: DataFrame, sign: Column | None = None) -> DataFrame:
    """Aggregate risk events into `TRUST_SUMS_SCHEMA`. A `sign` of -1 retracts a previously added event."""
    sign = F.lit(1) if sign is None else sign
    flags = F.col("flags")
    score = score_to_decimal(F.col("risk_score"))
    count_conditions = {
        "weight": F.expr("latency_ms IS NOT NULL"),
        "listings_scored": F.lit(True),
        "flagged": F.expr("status != 'OK'"),
        "review": F.expr("status = 'REVIEW'"),
        "with_flags": flags.isNotNull(),
        "near_duplicates": has_any_flag(flags, "near_duplicate"),
        "price_anomalies": has_any_flag(flags, *rules.PRICE_FLAGS),
        "velocity_alerts": has_any_flag(flags, "seller_velocity"),
        "shared_phone_alerts": has_any_flag(flags, "shared_phone"),
        "with_score": F.expr("risk_score IS NOT NULL"),
    }
    return risk_events.groupBy(
        times.hour_start(F.col("event_ts")).alias("metric_hour"),
        F.expr("zeroifnull(latency_ms) AS value"),
    ).agg(
        *(
            F.sum(F.when(condition, sign).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.sum(F.when(sign > 0, score).otherwise(-score)).alias("score_sum"),
    )


def compute_trust_metrics(trust_sums: DataFrame) -> DataFrame:
    """Compute hourly trust metrics from `TRUST_SUMS_SCHEMA` rows, which must be unique by hour and value."""
    return (
        quantiles.with_ranks(trust_sums, ["metric_hour"])
        .groupBy("metric_hour")
        .agg(
            *sum_columns("listings_scored", "flagged", "review"),
            rounded_ratio(F.sum("near_duplicates"), F.sum("with_flags"), 4).alias(
                "duplicate_rate"
            ),
            rounded_ratio(F.sum("price_anomalies"), F.sum("with_flags"), 4).alias(
                "price_anomaly_rate"
            ),
            *sum_columns("velocity_alerts", "shared_phone_alerts"),
            rounded_ratio(F.sum("score_sum"), F.sum("with_score"), 3).alias(
                "avg_risk_score"
            ),
            quantiles.inclusive_percentile(95).alias("p95_latency_ms"),
        )
    )


def mart_trust_metrics(fact_risk_events: DataFrame) -> DataFrame:
    """Compute hourly scored and flagged event counts, alert rates, mean risk score and exact p95 latency."""
    return compute_trust_metrics(to_trust_sums(fact_risk_events))
