"""Dimension and fact tables built from the staging models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.functions.scoring import has_any_flag
from stallwatch.operators.frames import last_per_key
from stallwatch.operators.joins import lookup_join
from stallwatch.plans.staging import COMMIT_ORDER
from stallwatch.schemas import POSITION

EVENT_TYPES = ("created", "snapshot", "updated", "price_changed", "deleted")

# A listing's latest change and its running count of price changes.
LISTING_STATE_SCHEMA = """listing_id bigint, kafka_offset bigint, kafka_partition int, seller_id bigint, category string,
    subcategory string, location string, title string, current_price double, is_deleted boolean,
    created_at timestamp_ntz, updated_at timestamp_ntz, last_event_ts timestamp_ntz, price_changes bigint"""

RISK_EVENT_ID = "md5(concat_ws('-', source_partition, source_offset)) AS risk_event_id"

_CATEGORY_KEY = "md5(concat_ws('|', category, subcategory)) AS category_key"
_LOCATION_KEY = "md5(location) AS location_key"
_PRICE_CHANGED = "price_before IS DISTINCT FROM price_after"


def to_listing_states(stg_listings: DataFrame) -> DataFrame:
    """Convert each change to a partial state in `LISTING_STATE_SCHEMA` that reflects only that change."""
    return stg_listings.selectExpr(
        "listing_id",
        *COMMIT_ORDER,
        "seller_id",
        "category",
        "subcategory",
        "location",
        "title",
        "coalesce(price_after, price_before) AS current_price",
        "op = 'd' AS is_deleted",
        "created_at",
        "updated_at",
        "event_ts AS last_event_ts",
        f"if(op = 'u' AND {_PRICE_CHANGED}, 1L, 0L) AS price_changes",
    )


def merge_listing_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per listing.

    The merge is commutative and associative, so it can be applied within tasks and across batches.
    """
    value_columns = [
        column
        for column in states.columns
        if column not in ("listing_id", "price_changes")
    ]
    merged = states.groupBy("listing_id").agg(
        F.max_by(F.struct(*value_columns), F.struct(*COMMIT_ORDER)).alias("latest"),
        F.sum("price_changes").alias("price_changes"),
    )
    return merged.select("listing_id", "latest.*", "price_changes")


def build_listing_dimension(states: DataFrame) -> DataFrame:
    """Project merged listing states to the `dim_listing` schema."""
    return states.selectExpr(
        "listing_id",
        "seller_id",
        _CATEGORY_KEY,
        _LOCATION_KEY,
        "category",
        "subcategory",
        "location",
        "title",
        "current_price",
        "is_deleted",
        "created_at",
        "updated_at",
        "price_changes",
        "last_event_ts",
    )


def dim_listing(stg_listings: DataFrame) -> DataFrame:
    """Return the current state of every listing, including deleted listings."""
    return build_listing_dimension(
        merge_listing_states(to_listing_states(stg_listings))
    )


def dim_seller(stg_sellers: DataFrame) -> DataFrame:
    """Return each active seller's current profile and the number of active accounts using its phone number."""
    active_sellers = (
        last_per_key(stg_sellers, ["seller_id"], COMMIT_ORDER)
        .filter("op != 'd'")
        .drop(*POSITION, "op")
    )
    accounts_per_phone = active_sellers.groupBy("phone").agg(
        F.count("*").alias("phone_shared_accounts")
    )
    return lookup_join(active_sellers, accounts_per_phone, ["phone"])


def dim_category(stg_listings: DataFrame) -> DataFrame:
    """Return the distinct category and subcategory pairs across all listing changes."""
    return (
        stg_listings.select("category", "subcategory")
        .distinct()
        .selectExpr(_CATEGORY_KEY, "*")
    )


def dim_location(stg_listings: DataFrame, city: str = "Dubai") -> DataFrame:
    """Return the distinct locations across all listing changes."""
    return (
        stg_listings.select("location")
        .distinct()
        .selectExpr(_LOCATION_KEY, "*")
        .withColumn("city", F.lit(city))
    )


def fact_listing_events(stg_listings: DataFrame) -> DataFrame:
    """Return one row per listing change, classified by event type."""
    return stg_listings.selectExpr(
        "md5(concat_ws('-', kafka_partition, kafka_offset)) AS listing_event_id",
        "listing_id",
        "seller_id",
        _CATEGORY_KEY,
        _LOCATION_KEY,
        f"""CASE WHEN op = 'c' THEN 'created' WHEN op = 'r' THEN 'snapshot' WHEN op = 'd' THEN 'deleted'
            WHEN {_PRICE_CHANGED} THEN 'price_changed' ELSE 'updated' END AS event_type""",
        "price_before",
        "price_after",
        "event_ts",
        *POSITION,
    )


def fact_listing_interactions(stg_interactions: DataFrame) -> DataFrame:
    """Return one row per buyer interaction, with its `interaction_date`."""
    return stg_interactions.withColumn(
        "interaction_date", F.col("created_at").cast("date")
    )


def fact_risk_events(stg_risk_events: DataFrame) -> DataFrame:
    """Return one row per scored listing change, with its flags expanded into boolean columns."""
    flags = F.col("flags")
    flag_names = (*rules.DUPLICATE_FLAGS, "seller_velocity", "shared_phone")
    return stg_risk_events.select(
        F.expr(RISK_EVENT_ID),
        "listing_id",
        "seller_id",
        "risk_score",
        "status",
        "flags",
        "event_ts",
        "latency_ms",
        *(has_any_flag(flags, name).alias(f"is_{name}") for name in flag_names),
        has_any_flag(flags, *rules.PRICE_FLAGS).alias("is_price_anomaly"),
    )
