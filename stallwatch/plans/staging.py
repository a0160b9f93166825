"""Staging models that parse and deduplicate the at-least-once lake into one typed row per message.

Each model parses before deduplicating, so its single shuffle carries a few typed columns instead of the
JSON row images. Malformed images and fields that can't be cast produce nulls rather than dropped rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions import times
from stallwatch.functions.json_values import parse_object
from stallwatch.operators.frames import first_per_key, with_evaluated, deduplicate
from stallwatch.schemas import POSITION

SOURCE_POSITION = ("source_partition", "source_offset")

# Messages with the same key share a Kafka partition, so offset order matches commit order.
COMMIT_ORDER = ("kafka_offset", "kafka_partition")


def _with_row_image(lake: DataFrame, topic: str, fields: str) -> DataFrame:
    """Filter to `topic` and add an `image` struct with the given CDC row image fields, parsed as strings."""
    schema_ddl = ", ".join(
        f"{name} {'array<string>' if name == 'flags' else 'string'}"
        for name in fields.split()
    )
    image = parse_object(F.coalesce("after_json", "before_json"), schema_ddl)
    return with_evaluated(lake.filter(F.col("topic") == topic), image=image)


def _extract_field(name: str, data_type: str) -> Column:
    return F.expr(f"try_cast(image.{name} AS {data_type}) AS {name}")


def _extract_timestamp(name: str) -> Column:
    return times.parse_utc_timestamp(F.col(f"image.{name}")).alias(name)


def stg_cdc_events(lake: DataFrame) -> DataFrame:
    """Return one row per message across all topics. `row_json` is the after image, or the before image if null."""
    return deduplicate(lake, schemas.MESSAGE_ID).select(
        *schemas.MESSAGE_ID,
        times.from_epoch_ms(F.col("kafka_ts_ms")).alias("kafka_ts"),
        "op",
        "key_json",
        "source_ts_ms",
        "before_json",
        "after_json",
        F.coalesce("after_json", "before_json").alias("row_json"),
    )


def stg_listings(lake: DataFrame) -> DataFrame:
    """Return one row per listing message, with the price before and after the change."""
    fields = "listing_id seller_id category subcategory location title price created_at updated_at"
    price_before = parse_object(F.col("before_json"), "price string")["price"]
    changes = _with_row_image(lake, schemas.LISTINGS_TOPIC, fields).select(
        *POSITION,
        "op",
        _extract_field("listing_id", "bigint"),
        _extract_field("seller_id", "bigint"),
        "image.category",
        "image.subcategory",
        "image.location",
        "image.title",
        price_before.try_cast("double").alias("price_before"),
        F.expr(
            "if(after_json IS NULL, NULL, try_cast(image.price AS double)) AS price_after"
        ),
        _extract_timestamp("created_at"),
        _extract_timestamp("updated_at"),
        times.from_epoch_ms(F.col("source_ts_ms")).alias("event_ts"),
    )
    return deduplicate(changes, POSITION)


def stg_sellers(lake: DataFrame) -> DataFrame:
    """Return one row per seller message."""
    changes = _with_row_image(
        lake, schemas.SELLERS_TOPIC, "seller_id name phone seller_type created_at"
    ).select(
        *POSITION,
        "op",
        _extract_field("seller_id", "bigint"),
        F.col("image.name").alias("seller_name"),
        "image.phone",
        "image.seller_type",
        _extract_timestamp("created_at"),
    )
    return deduplicate(changes, POSITION)


def stg_interactions(lake: DataFrame) -> DataFrame:
    """Return one row per create or snapshot message for a buyer interaction."""
    fields = "interaction_id listing_id interaction_type created_at"
    interactions = _with_row_image(
        lake.filter("op IN ('c', 'r')"), schemas.INTERACTIONS_TOPIC, fields
    ).select(
        *POSITION,
        _extract_field("interaction_id", "bigint"),
        _extract_field("listing_id", "bigint"),
        "image.interaction_type",
        _extract_timestamp("created_at"),
    )
    return interactions.distinct().drop(*POSITION)


def first_risk_records(lake: DataFrame) -> DataFrame:
    """Return the first risk record for each scored message, keeping its own Kafka position and dropping replays."""
    fields = "source_partition source_offset listing_id seller_id risk_score flags status event_ts_ms latency_ms"
    records = _with_row_image(lake, schemas.RISK_TOPIC, fields).select(
        *POSITION,
        _extract_field("source_partition", "int"),
        _extract_field("source_offset", "bigint"),
        _extract_field("listing_id", "bigint"),
        _extract_field("seller_id", "bigint"),
        _extract_field("risk_score", "double"),
        "image.flags",
        "image.status",
        times.from_epoch_ms(F.col("image.event_ts_ms").try_cast("bigint")).alias(
            "event_ts"
        ),
        _extract_field("latency_ms", "bigint"),
    )
    return deduplicate_risk_records(records)


def deduplicate_risk_records(records: DataFrame) -> DataFrame:
    """Deduplicate typed risk records by source message, keeping the record with the lowest offset."""
    return first_per_key(records, SOURCE_POSITION, COMMIT_ORDER)


def stg_risk_events(lake: DataFrame) -> DataFrame:
    """Return one typed risk record per scored message, deduplicating detector replays."""
    return first_risk_records(lake).drop(*POSITION)
