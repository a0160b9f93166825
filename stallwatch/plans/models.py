"""Registry of warehouse models, with their dependencies and descriptions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stallwatch.plans import core, marts, staging

LAKE = "lake"
AS_OF = "as_of"


@dataclass(frozen=True)
class Model:
    """A table produced by calling `build` on `inputs`, which may be other models, `LAKE` or the `AS_OF` timestamp."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    description: str
    published: bool = False


# In topological order: every model is listed after its inputs.
MODELS = {
    "stg_cdc_events": Model(
        staging.stg_cdc_events, (LAKE,), "Each archived log message once."
    ),
    "stg_listings": Model(
        staging.stg_listings, (LAKE,), "Listing messages as typed changes."
    ),
    "stg_sellers": Model(
        staging.stg_sellers, (LAKE,), "Seller messages as typed changes."
    ),
    "stg_interactions": Model(
        staging.stg_interactions,
        (LAKE,),
        "Created and snapshotted interactions, typed.",
    ),
    "stg_risk_events": Model(
        staging.stg_risk_events,
        (LAKE,),
        "The first risk record of each scored message.",
    ),
    "dim_listing": Model(
        core.dim_listing,
        ("stg_listings",),
        "Each listing as its latest change left it; deleted listings stay, with is_deleted set.",
        published=True,
    ),
    "dim_seller": Model(
        core.dim_seller,
        ("stg_sellers",),
        "Each live seller account; phone_shared_accounts counts the live accounts on its phone.",
        published=True,
    ),
    "dim_category": Model(
        core.dim_category,
        ("stg_listings",),
        "Category and subcategory pairs with their keys.",
    ),
    "dim_location": Model(
        core.dim_location, ("stg_listings",), "Locations with their keys and city."
    ),
    "fact_listing_events": Model(
        core.fact_listing_events, ("stg_listings",), "Listing changes by kind."
    ),
    "fact_listing_interactions": Model(
        core.fact_listing_interactions,
        ("stg_interactions",),
        "Buyers' views, favorites and leads by date.",
    ),
    "fact_risk_events": Model(
        core.fact_risk_events,
        ("stg_risk_events",),
        "The detector's verdict on each scored listing change, with a true-or-false column per kind of flag.",
        published=True,
    ),
    "mart_seller_health": Model(
        marts.mart_seller_health,
        ("dim_seller", "dim_listing", "fact_risk_events", "fact_listing_interactions"),
        "How far each live seller can be trusted (health_score, 0 to 1), with the counts behind it and leads drawn.",
        published=True,
    ),
    "mart_listing_quality": Model(
        marts.mart_listing_quality,
        ("dim_listing", "fact_listing_interactions", "fact_risk_events", AS_OF),
        "Each live listing graded poor, stale, good or ok from its newest risk status, freshness and past week.",
        published=True,
    ),
    "mart_marketplace_funnel": Model(
        marts.mart_marketplace_funnel,
        ("dim_listing", "fact_listing_interactions"),
        "Supply and demand by day, category and location, from new listings down to leads.",
        published=True,
    ),
    "mart_trust_metrics": Model(
        marts.mart_trust_metrics,
        ("fact_risk_events",),
        "What the detector found in each hour, and how long after the commit it found it.",
        published=True,
    ),
}


def build_model_plan(name: str, lake: DataFrame, as_of: datetime) -> DataFrame:
    """Build a model as a single query plan over the lake, so Catalyst can prune unused topics and columns."""
    resolved = {LAKE: lake, AS_OF: as_of}

    def resolve(model_name: str):
        if model_name not in resolved:
            resolved[model_name] = MODELS[model_name].build(
                *map(resolve, MODELS[model_name].inputs)
            )
        return resolved[model_name]

    return resolve(name)
