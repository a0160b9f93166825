"""Convert database exports to CDC snapshot rows, and apply CDC changes to exported tables."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions import json_values as js, times
from stallwatch.operators.frames import last_per_key, with_evaluated
from stallwatch.plans.staging import COMMIT_ORDER
from stallwatch.workspace import materialize

# An exported row's primary key, recovered from the partition and offset assigned by `to_snapshot_rows`.
SNAPSHOT_ROW_ID = (
    "if(kafka_partition = -2, kafka_offset, kafka_offset ^ shiftleft(1L, 63))"
)

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


class DatabaseExport(NamedTuple):
    """The three tables of a database export."""

    sellers: DataFrame
    listings: DataFrame
    listing_interactions: DataFrame


def to_snapshot_rows(table: DataFrame, topic: str, exported_at: datetime) -> DataFrame:
    """Convert an exported table to lake snapshot rows (op r), using its first column as the primary key.

    These rows never passed through Kafka, so they get synthetic negative partitions and offsets derived from their
    keys. This keeps message IDs unique, makes a reload add only duplicates, and sorts them before all CDC changes.
    """
    key_column = table.columns[0]
    exported_ms = times.to_epoch_ms(exported_at)
    return table.select(
        F.lit(topic).alias("topic"),
        F.expr(f"if({key_column} < 0, -2, -1) AS kafka_partition"),
        F.expr(f"{key_column} | shiftleft(1L, 63) AS kafka_offset"),
        F.lit(exported_ms).cast("bigint").alias("kafka_ts_ms"),
        F.lit("r").alias("op"),
        F.to_json(F.struct(key_column)).alias("key_json"),
        F.lit(exported_ms).cast("bigint").alias("source_ts_ms"),
        F.lit(None).cast("string").alias("before_json"),
        F.to_json(F.struct(*table.columns), _ROW_JSON_OPTIONS).alias("after_json"),
        F.lit(exported_at.date()).alias("dt"),
        F.lit(exported_at.hour).alias("hour"),
    )


def apply_listing_changes(listings: DataFrame, lake: DataFrame) -> DataFrame:
    """Apply the lake's upserts and deletes to `listings`, using the latest change for each listing."""
    value_fields = [field for field in listings.schema if field.name != "listing_id"]
    image_schema = ", ".join(
        ["listing_id bigint", *(f"{field.name} string" for field in value_fields)]
    )
    changes = with_evaluated(
        lake.filter(
            f"topic = '{schemas.LISTINGS_TOPIC}' AND op IN ('c', 'r', 'u', 'd')"
        ),
        image=js.parse_object(F.coalesce("after_json", "before_json"), image_schema),
    )
    typed_columns = {"listing_id": F.col("image.listing_id")}
    for field in value_fields:
        text = F.col(f"image.{field.name}")
        is_timestamp = field.dataType.typeName() == "timestamp_ntz"
        typed_columns[field.name] = (
            times.parse_utc_timestamp(text)
            if is_timestamp
            else text.try_cast(field.dataType)
        )
    parsed = (
        changes.withColumns(typed_columns)
        .filter("listing_id IS NOT NULL")
        .select(*listings.columns, "op", *COMMIT_ORDER)
    )
    latest = materialize(last_per_key(parsed, ["listing_id"], COMMIT_ORDER))
    return listings.join(latest, "listing_id", "anti").unionByName(
        latest.filter("op != 'd'").select(*listings.columns)
    )
