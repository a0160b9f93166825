"""Detection of phone numbers used by multiple seller accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.frames import union_all
from stallwatch.operators.joins import lookup_join
from stallwatch.operators.timeline import Timeline
from stallwatch.schemas import POSITION
from stallwatch.workspace import materialize

# When broker timestamps tie, a seller message sorts first so that it is visible to the listing change.
_AS_OF_ORDER = ("batch", "kafka_ts_ms", "asks", *POSITION)


def _union_facts_and_events(facts: DataFrame, events: DataFrame) -> DataFrame:
    return union_all(
        [events.withColumn("asks", F.lit(1)), facts.withColumn("asks", F.lit(0))]
    )


def with_phone_accounts(
    events: DataFrame, profiles: DataFrame, increments: DataFrame
) -> DataFrame:
    """Add the seller's `phone`, its `accounts` count and `is_shared_phone` as of each event's arrival.

    Performs two as-of joins: by seller to `profiles`, the `phone` history of each `seller_id`, then by phone to
    `increments`, the number of accounts `added` to each `phone` over time. All three inputs need `ARRIVAL_ORDER`.
    """
    seller_history = _union_facts_and_events(
        profiles.withColumnRenamed("phone", "new_phone"), events
    )
    with_phone = Timeline(seller_history, ["seller_id"], _AS_OF_ORDER).latest(
        seller_history, phone=F.col("new_phone")
    )
    phone_history = _union_facts_and_events(
        increments,
        materialize(with_phone.filter("asks = 1").select(*events.columns, "phone")),
    )
    return (
        Timeline(phone_history, ["phone"], _AS_OF_ORDER)
        .running_sum(phone_history, accounts=F.expr("zeroifnull(added)"))
        .filter("asks = 1")
        .selectExpr(
            *events.columns,
            "phone",
            "accounts",
            "accounts > 1 AND phone != '' AS is_shared_phone"
        )
    )


def find_shared_phone_sellers(sellers: DataFrame) -> DataFrame:
    """Return each `seller_id` sharing a non-empty phone, with that phone's smallest seller ID as `first_seller_id`."""
    phones = sellers.filter("phone != ''").select("seller_id", "phone")
    phone_stats = phones.groupBy("phone").agg(
        F.count("*").alias("accounts"), F.min("seller_id").alias("first_seller_id")
    )
    return lookup_join(phones, phone_stats.filter("accounts > 1"), ["phone"]).select(
        "seller_id", "first_seller_id"
    )
