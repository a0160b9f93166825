"""Listing price history and CDC continuity checks, derived from changes in commit order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.timeline import Timeline
from stallwatch.plans.staging import COMMIT_ORDER
from stallwatch.schemas import POSITION
from stallwatch.workspace import materialize


def _with_previous_change(stg_listings: DataFrame) -> tuple[Timeline, DataFrame]:
    changes = materialize(
        stg_listings.filter(
            "listing_id IS NOT NULL AND op IN ('c', 'r', 'u', 'd')"
        ).select(
            *POSITION, "listing_id", "op", "price_before", "price_after", "event_ts"
        )
    )
    timeline = Timeline(changes, ["listing_id"], COMMIT_ORDER)
    return timeline, timeline.previous(
        changes, prior=F.struct("kafka_offset", "op", "price_after")
    )


def price_history(stg_listings: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history. A price change or delete closes the current validity interval."""
    timeline, changes = _with_previous_change(stg_listings)
    starts_interval = "prior IS NULL OR prior.op = 'd' OR price_after IS DISTINCT FROM prior.price_after"
    boundaries = changes.filter(f"op = 'd' OR {starts_interval}")
    versioned = timeline.running_sum(
        timeline.settled(boundaries.drop("prior")), version=F.expr("if(op = 'd', 0, 1)")
    )
    intervals = timeline.following(
        timeline.settled(versioned), closing=F.struct("event_ts")
    )
    return intervals.filter("op != 'd'").selectExpr(
        "listing_id",
        "int(version) AS version",
        "price_after AS price",
        "event_ts AS valid_from",
        "closing.event_ts AS valid_to",
        "closing IS NULL AS is_current",
    )


def find_chain_breaks(stg_listings: DataFrame) -> DataFrame:
    """Find updates and deletes whose `price_before` differs from the previous change's `price_after`.

    A mismatch suggests a lost or duplicated message.
    """
    _, changes = _with_previous_change(stg_listings)
    mismatches = changes.filter(
        "op IN ('u', 'd') AND prior IS NOT NULL AND price_before IS DISTINCT FROM prior.price_after"
    )
    return mismatches.selectExpr(
        *POSITION,
        "listing_id",
        "op",
        "prior.kafka_offset AS previous_offset",
        "prior.price_after AS expected_price",
        "price_before",
    )
