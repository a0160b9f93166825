"""Incremental refresh of stored models, rebuilding only the keys and hours affected by new messages.

Affected keys are derived from the staged history alone, never from a model's existing rows, and their rows are
fully recomputed. A refresh is therefore idempotent and independent of how messages were batched or ordered.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import times
from stallwatch.operators.frames import union_all
from stallwatch.operators.joins import broadcast_if_small, lookup_join
from stallwatch.plans import core, marts, staging
from stallwatch.schemas import POSITION

# Typed risk records, including replays.
RISK_RECORDS = "risk_records"


def _get_distinct_keys(key: str, *dfs: DataFrame) -> DataFrame:
    return broadcast_if_small(union_all(df.select(key) for df in dfs).distinct())


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(df, keys, keys.columns, "semi")


def _replace_by_keys(
    existing: DataFrame, keys: DataFrame, updates: DataFrame
) -> DataFrame:
    return lookup_join(existing, keys, keys.columns, "anti").unionByName(
        _filter_by_keys(updates, keys)
    )


def _with_event_id(records: DataFrame) -> DataFrame:
    return records.selectExpr("*", core.RISK_EVENT_ID)


def _with_hour(records: DataFrame) -> DataFrame:
    return records.withColumn("metric_hour", times.hour_start(F.col("event_ts")))


class Refresh:
    """Incrementally refresh warehouse models.

    Each public method is named after a model. It takes the model's existing rows followed by its current inputs,
    and returns the full refreshed model.

    `staged` holds all rows of the models with one row per message. `added` holds the subset not yet reflected
    in the existing rows.
    """

    def __init__(self, staged: Mapping[str, DataFrame], added: Mapping[str, DataFrame]):
        self._staged, self._added = staged, added

    def _history(self, model: str, key: str, *extra_key_dfs: DataFrame) -> DataFrame:
        """Return all staged rows whose key appears in the model's added rows or in `extra_key_dfs`."""
        return _filter_by_keys(
            self._staged[model],
            _get_distinct_keys(key, self._added[model], *extra_key_dfs),
        )

    def _phones(self) -> DataFrame:
        return _get_distinct_keys("phone", self._history("stg_sellers", "seller_id"))

    def _event_ids(self) -> DataFrame:
        return _get_distinct_keys(
            "risk_event_id", _with_event_id(self._added[RISK_RECORDS])
        )

    def _rival_records(self, event_ids: DataFrame) -> DataFrame:
        """Return all staged risk records for `event_ids`: the added records and any existing duplicates."""
        return _filter_by_keys(_with_event_id(self._staged[RISK_RECORDS]), event_ids)

    def stg_risk_events(self, existing: DataFrame, _lake: DataFrame) -> DataFrame:
        event_ids = self._event_ids()
        deduplicated = staging.deduplicate_risk_records(
            self._rival_records(event_ids)
        ).drop(*POSITION)
        return _replace_by_keys(_with_event_id(existing), event_ids, deduplicated).drop(
            "risk_event_id"
        )

    def dim_listing(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        listing_ids = _get_distinct_keys("listing_id", self._added["stg_listings"])
        return _replace_by_keys(
            existing,
            listing_ids,
            core.dim_listing(_filter_by_keys(changes, listing_ids)),
        )

    def dim_seller(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        phones = self._phones()
        return _replace_by_keys(
            existing,
            phones,
            core.dim_seller(
                _filter_by_keys(
                    changes,
                    _get_distinct_keys("seller_id", _filter_by_keys(changes, phones)),
                )
            ),
        )

    def dim_category(self, existing: DataFrame, _changes: DataFrame) -> DataFrame:
        return existing.unionByName(
            core.dim_category(self._added["stg_listings"])
        ).distinct()

    def dim_location(self, existing: DataFrame, _changes: DataFrame) -> DataFrame:
        return existing.unionByName(
            core.dim_location(self._added["stg_listings"])
        ).distinct()

    def fact_risk_events(self, existing: DataFrame, records: DataFrame) -> DataFrame:
        return _replace_by_keys(
            existing, self._event_ids(), core.fact_risk_events(records)
        )

    def mart_seller_health(
        self,
        existing: DataFrame,
        sellers: DataFrame,
        listings: DataFrame,
        risk_events: DataFrame,
        interactions: DataFrame,
    ) -> DataFrame:
        new_leads = self._added["fact_listing_interactions"].filter(
            "interaction_type = 'lead'"
        )
        seller_ids = _get_distinct_keys(
            "seller_id",
            _filter_by_keys(self._staged["stg_sellers"], self._phones()),
            self._history("stg_listings", "listing_id", new_leads),
            self._rival_records(self._event_ids()),
        )
        inputs = (
            _filter_by_keys(df, seller_ids) for df in (sellers, listings, risk_events)
        )
        return _replace_by_keys(
            existing, seller_ids, marts.mart_seller_health(*inputs, interactions)
        )

    def mart_marketplace_funnel(
        self, existing: DataFrame, listings: DataFrame, interactions: DataFrame
    ) -> DataFrame:
        changes = self._history("stg_listings", "listing_id")
        affected_interactions = _filter_by_keys(
            interactions, _get_distinct_keys("listing_id", self._added["stg_listings"])
        )
        date_sources = (
            changes,
            affected_interactions,
            self._added["fact_listing_interactions"],
        )
        dates = _get_distinct_keys(
            "activity_date",
            *(df.selectExpr("date(created_at) AS activity_date") for df in date_sources)
        )
        interactions_on_dates = _filter_by_keys(
            interactions, dates.toDF("interaction_date")
        )
        return _replace_by_keys(
            existing,
            dates,
            marts.mart_marketplace_funnel(listings, interactions_on_dates),
        )

    def mart_trust_metrics(
        self, existing: DataFrame, risk_events: DataFrame
    ) -> DataFrame:
        hours = _get_distinct_keys(
            "metric_hour", _with_hour(self._rival_records(self._event_ids()))
        )
        return _replace_by_keys(
            existing,
            hours,
            marts.mart_trust_metrics(_filter_by_keys(_with_hour(risk_events), hours)),
        )
