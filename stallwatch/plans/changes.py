"""Parse and validate CDC messages, select the events to score, and convert to and from the archive format.

A change is a JSON envelope `{before, after, source: {ts_ms}, op}`, where op is c (create), r (snapshot),
u (update), d (delete) or t (truncate) and `source.ts_ms` is the commit time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions import json_values as js, times
from stallwatch.operators.frames import with_evaluated, deduplicate

_LISTING_TEXT_FIELDS = ("category", "subcategory", "location", "title", "description")
_ROW_FIELD_TYPES = {
    **dict.fromkeys(
        ("listing_id", "seller_id", "interaction_id", "image_phash"), "bigint"
    ),
    **dict.fromkeys((*_LISTING_TEXT_FIELDS, "phone", "created_at"), "string"),
    "price": "double",
}
_ROW_IMAGE_TYPE = f"struct<{js.strict_fields_ddl(_ROW_FIELD_TYPES)}>"
_ENVELOPE_SCHEMA = f"op variant, source struct<ts_ms bigint>, before {_ROW_IMAGE_TYPE}, after {_ROW_IMAGE_TYPE}"

# Validation rules: each maps a SQL condition that the detector requires to its error message.
_LISTING_RULES = {
    "op IN ('c', 'r', 'u', 'd')": "op is not c, r, u or d",
    "source_ts_ms IS NOT NULL": "source.ts_ms is not an integer",
    "listing_id IS NOT NULL": "listing_id is not an integer",
    "seller_id IS NOT NULL": "seller_id is not an integer",
    "price IS NOT NULL": "price is not a number",
    "created_at IS NOT NULL": "created_at is not an ISO-8601 date and time",
    **{f"{name} IS NOT NULL": f"{name} is not text" for name in _LISTING_TEXT_FIELDS},
    "op != 'u' OR price_before IS NOT NULL": "update without a numeric price before it",
}
_SELLER_RULES = {
    "NOT has_after OR seller_id IS NOT NULL": "seller_id is not an integer",
    "NOT has_after OR phone IS NOT NULL": "phone is not text",
}
_NOT_AN_OBJECT_ERROR = "value is not a JSON object"
_AFTER_IMAGE_RULES = {
    "has_after OR get_json_object(message_value, '$.after') IS NULL": "after is not an object"
}

_IS_VALID_LISTING = f"topic = '{schemas.LISTINGS_TOPIC}' AND error IS NULL"
IS_SCORED = f"{_IS_VALID_LISTING} AND (op IN ('c', 'r') OR (op = 'u' AND price != price_before))"
IS_NEW_LISTING = f"{_IS_VALID_LISTING} AND op IN ('c', 'r')"
IS_PRICE_EDIT = f"{IS_SCORED} AND op = 'u'"
IS_LISTING_DELETE = f"{_IS_VALID_LISTING} AND op = 'd'"
IS_SELLER_PROFILE = f"topic = '{schemas.SELLERS_TOPIC}' AND error IS NULL AND has_after"


def deduplicate_messages(
    messages: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Drop tombstones and duplicates. The shuffle also spreads a skewed Kafka partition across `num_partitions`."""
    return deduplicate(
        messages.filter("message_value IS NOT NULL"), schemas.MESSAGE_ID, num_partitions
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add typed columns from each CDC message's row image (after, else before), and `error` if it is invalid.

    Tombstones and messages from non-CDC topics are dropped. Supports streaming DataFrames.
    """
    changes = messages.filter(
        F.col("topic").isin(*schemas.CHANGE_TOPICS) & F.col("message_value").isNotNull()
    )
    changes = with_evaluated(
        changes, envelope=js.parse_object(F.col("message_value"), _ENVELOPE_SCHEMA)
    ).selectExpr(
        "*",
        "coalesce(envelope.after, envelope.before) AS row",
        "envelope.before IS NOT NULL AS has_before",
        "envelope.after IS NOT NULL AS has_after",
        "envelope.source.ts_ms AS source_ts_ms",
        "envelope.before.price AS price_before",
    )
    fields = js.extract_strict_values(
        "envelope", {"op": "string"}
    ) | js.extract_strict_values("row", _ROW_FIELD_TYPES)
    timestamps = {
        "created_at": times.parse_iso_timestamp(F.col("created_at")),
        "event_ts": times.from_epoch_ms(F.col("source_ts_ms")),
    }
    return with_evaluated(
        changes.withColumns(fields).withColumns(timestamps), error=_validation_error()
    ).drop("envelope", "row")


def _validation_error() -> Column:
    cases = [
        f"WHEN topic = '{topic}' AND ({rule}) IS NOT TRUE THEN '{error}'"
        for topic, rules in (
            (schemas.LISTINGS_TOPIC, _LISTING_RULES),
            (schemas.SELLERS_TOPIC, _SELLER_RULES),
        )
        for rule, error in (_AFTER_IMAGE_RULES | rules).items()
    ]
    return F.expr(
        f"CASE WHEN envelope IS NULL THEN '{_NOT_AN_OBJECT_ERROR}' {' '.join(cases)} END"
    )


def uniform_changes(changes: DataFrame) -> DataFrame:
    """Project valid decoded changes from all three source tables to a common schema, with the row image as JSON."""
    row_id = (
        F.when(F.col("topic") == schemas.SELLERS_TOPIC, F.col("seller_id"))
        .when(F.col("topic") == schemas.LISTINGS_TOPIC, F.col("listing_id"))
        .otherwise(F.col("interaction_id"))
    )
    row_json = F.when(
        F.col("has_after"), F.get_json_object("message_value", "$.after")
    ).when(F.col("has_before"), F.get_json_object("message_value", "$.before"))
    return changes.filter("error IS NULL").select(
        *schemas.MESSAGE_ID,
        "op",
        "event_ts",
        "has_before",
        "has_after",
        row_id.alias("row_id"),
        row_json.alias("row_json"),
    )


def select_scored_events(changes: DataFrame) -> DataFrame:
    """Select the decoded changes eligible for risk scoring: creates, snapshots and price edits."""
    listing_columns = (
        "listing_id",
        "seller_id",
        "category",
        "subcategory",
        "location",
        "price",
        "created_at",
    )
    return changes.filter(IS_SCORED).select(
        *schemas.POSITION, "kafka_ts_ms", "op", *listing_columns, "event_ts"
    )


def parse_raw_envelope(json_col: Column) -> Column:
    """Parse a CDC envelope for `extract_raw_fields`, returning null if it is not a JSON object."""
    schema = "op string, source struct<ts_ms bigint>, before string, after string, event_ts_ms bigint"
    return js.parse_object(json_col, schema)


def extract_raw_fields(json_col: Column, envelope: Column) -> dict[str, Column]:
    """Extract unvalidated `op`, `source_ts_ms`, `before_json` and `after_json` from a `parse_raw_envelope` result."""
    return {
        "op": envelope["op"],
        "source_ts_ms": envelope["source"]["ts_ms"],
        "before_json": js.get_field_json(json_col, envelope, "before"),
        "after_json": js.get_field_json(json_col, envelope, "after"),
    }


def with_arrival_hour(messages: DataFrame) -> DataFrame:
    """Add the lake partition columns `dt` and `hour`, derived from each message's broker arrival time."""
    arrival_ts = times.from_epoch_ms(F.col("kafka_ts_ms"))
    return messages.withColumns(
        {"dt": arrival_ts.cast("date"), "hour": F.hour(arrival_ts)}
    )


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Compute the offset range and non-tombstone count (`events`) for messages of any topic in a single pass.

    Returns one row per Kafka partition, plus a row with `message_value` and `error` per value that isn't a JSON object.
    """
    value = F.col("message_value")
    is_malformed = value.isNotNull() & js.parse_object(value, "op string").isNull()
    malformed = F.when(is_malformed, F.struct("kafka_offset", value)).alias("malformed")
    summary = messages.groupBy(*schemas.LOG_PARTITION, malformed).agg(
        F.array(F.min("kafka_offset"), F.max("kafka_offset")).alias("offset_range"),
        F.count(value).alias("events"),
    )
    return summary.selectExpr(
        "*", "malformed.*", f"nvl2(malformed, '{_NOT_AN_OBJECT_ERROR}', NULL) AS error"
    )


def with_archive_columns(messages: DataFrame) -> DataFrame:
    """Add the columns used to archive a message's key and value in the lake.

    CDC envelopes are split into fields; any other object, such as a risk record, is stored as is in `after_json`.
    """
    value = F.col("message_value")
    envelope = F.col("envelope")
    raw_fields = extract_raw_fields(value, envelope) | {
        "is_change": js.has_field(value, envelope, "source")
    }
    archive_columns = {
        "op": F.expr("if(is_change, op, NULL)"),
        "key_json": F.expr("nullif(message_key, '')"),
        "source_ts_ms": F.expr("if(is_change, source_ts_ms, envelope.event_ts_ms)"),
        "before_json": F.expr("if(is_change, before_json, NULL)"),
        "after_json": F.expr(
            "if(is_change, after_json, nvl2(envelope, message_value, NULL))"
        ),
    }
    parsed = with_evaluated(messages, envelope=parse_raw_envelope(value))
    return (
        parsed.withColumns(raw_fields)
        .withColumns(archive_columns)
        .drop("envelope", "is_change")
    )


def restore_archived_changes(lake: DataFrame) -> DataFrame:
    """Rebuild messages from archived CDC rows. A row image that isn't a JSON object is treated as null."""

    def image_or_null(column: str) -> Column:
        return F.when(
            js.parse_object(F.col(column), "op string").isNotNull(), F.col(column)
        ).otherwise("null")

    metadata_json = F.expr(
        "substr(to_json(named_struct('source', named_struct('ts_ms', source_ts_ms), 'op', op)), 2)"
    )
    images = (
        F.lit('{"before":'),
        image_or_null("before_json"),
        F.lit(',"after":'),
        image_or_null("after_json"),
        F.lit(","),
    )
    return lake.select(
        *schemas.MESSAGE_ID,
        "kafka_ts_ms",
        F.concat(*images, metadata_json).alias("message_value"),
    )
