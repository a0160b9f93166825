"""Cloud ingestion of listing changes delivered as stream batches or single HTTP requests."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import json_values as js
from stallwatch.operators.frames import sum_columns, union_all, with_evaluated
from stallwatch.plans.changes import parse_raw_envelope, extract_raw_fields
from stallwatch.plans.risk_records import with_score
from stallwatch.trust.prices import compare_to_benchmark

RECORD_ID = ("request_id", "record_index")

RAW_SCHEMA = """request_id string, record_index int, sequence_number string, op string, source_ts_ms bigint,
    before_json string, after_json string, dt date, hour int"""
ALERT_SCHEMA = """request_id string, record_index int, sequence_number string, listing_id bigint, seller_id bigint,
    risk_score double, flags array<string>, status string, dt date, hour int"""
RECEIPT_SCHEMA = (
    "request_id string, outcome string, record_count bigint, flagged_count bigint"
)

_PRICE_CHECK_FIELDS = {
    "listing_id": "bigint",
    "seller_id": "bigint",
    "category": "string",
    "location": "string",
    "price": "double",
}
_RAW_COLUMNS = (
    *RECORD_ID,
    "sequence_number",
    "op",
    "source_ts_ms",
    "before_json",
    "after_json",
    "dt",
    "hour",
)


def _decode_base64(sql_expr: str) -> str:
    return f"try_validate_utf8(string(try_to_binary({sql_expr}, 'base64')))"


def _parse_envelope(value: Column) -> Column:
    return js.parse_object(value, "schema variant, payload variant")


def _unwrap_payload(record: Column) -> Column:
    """Return the payload if the record's value has both `schema` and `payload`, otherwise the value itself."""
    value = record["value"]
    wrapper = record["wrapper"]
    payload = F.to_json(wrapper["payload"])
    return (
        F.when(wrapper["schema"].isNull() | wrapper["payload"].isNull(), value)
        .when(payload.startswith("{"), F.get_json_object(value, "$.payload"))
        .otherwise(payload)
    )


def _is_blank(value: Column) -> Column:
    return value.rlike(r"^\s*(null|\{\s*\})\s*\z").eqNullSafe(True)


def parse_deliveries(deliveries: DataFrame, token: str) -> DataFrame:
    """Parse deliveries into raw changes with a `kept` flag and the delivery's `outcome`, at least one row each.

    An HTTP request without a valid token is forbidden. Deliveries are atomic: one value that is neither a JSON
    object nor null fails the whole delivery, because the sender retries it in full.
    """
    # Comparing digests keeps the token itself out of query plans and event logs.
    digest = hashlib.sha256(token.encode()).hexdigest()
    body = f"CASE WHEN coalesce(body, '') = '' THEN 'null' WHEN is_base64 THEN {_decode_base64('body')} ELSE body END"
    decoded = deliveries.selectExpr(
        "request_id",
        "date(received_at) AS dt",
        "hour(received_at) AS hour",
        f"records IS NOT NULL OR sha2(token, 256) <=> '{digest}' AS allowed",
        f"""coalesce(
            transform(records, record -> struct(record.sequence_number, {_decode_base64("record.data")} AS value)),
            array(struct(request_id AS sequence_number, {body} AS value))
        ) AS records""",
    )
    # Validate each delivery before exploding it, which avoids a shuffle to regroup its records.
    records = F.transform(
        "records",
        lambda record: record.withField("wrapper", _parse_envelope(record["value"])),
    )
    records = F.transform(
        records,
        lambda record: record.withField("value", _unwrap_payload(record)).dropFields(
            "wrapper"
        ),
    )
    records = F.transform(
        records,
        lambda record: record.withField(
            "envelope", parse_raw_envelope(record["value"])
        ),
    )
    has_malformed = F.exists(
        "opened",
        lambda record: record["envelope"].isNull() & ~_is_blank(record["value"]),
    )
    outcome = (
        F.when(~F.col("allowed"), "forbidden")
        .when(has_malformed, "failed")
        .otherwise("ok")
    )
    value = F.col("record.value")
    envelope = F.col("record.envelope")
    return (
        with_evaluated(with_evaluated(decoded, opened=records), outcome=outcome)
        .selectExpr(
            "*",
            "posexplode_outer(if(outcome = 'ok', opened, NULL)) AS (record_index, record)",
        )
        .withColumns(
            extract_raw_fields(value, envelope)
            | {"sequence_number": F.col("record.sequence_number")}
        )
        .select(
            *_RAW_COLUMNS,
            "outcome",
            (envelope.isNotNull() & ~_is_blank(value)).alias("kept"),
        )
    )


def to_raw_rows(parsed_records: DataFrame) -> DataFrame:
    """Select the records that `parse_deliveries` marked as `kept`, projected to `RAW_SCHEMA`."""
    return parsed_records.filter("kept").select(*_RAW_COLUMNS)


def detect_price_alerts(raw_changes: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return `ALERT_SCHEMA` rows for created or updated listings priced far from their benchmark.

    This is the only stateless check.
    """
    after_image = js.parse_object(
        F.col("after_json"), js.strict_fields_ddl(_PRICE_CHECK_FIELDS)
    )
    changes = with_evaluated(raw_changes.filter("op IN ('c', 'u')"), image=after_image)
    listings = changes.withColumns(
        js.extract_strict_values("image", _PRICE_CHECK_FIELDS)
    )
    flagged = compare_to_benchmark(listings, benchmarks).filter(
        "price_flag IS NOT NULL"
    )
    return with_score(flagged.withColumn("flags", F.array("price_flag"))).select(
        *RECORD_ID,
        "sequence_number",
        "listing_id",
        "seller_id",
        "risk_score",
        "flags",
        "status",
        "dt",
        "hour",
    )


def receipts(parsed_records: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each delivery's outcome and its counts of accepted and flagged records."""
    record_counts = parsed_records.selectExpr(
        "request_id", "outcome", "int(kept) AS record_count"
    )
    all_counts = union_all(
        [record_counts, alerts.selectExpr("request_id", "1 AS flagged_count")]
    )
    return all_counts.groupBy("request_id").agg(
        F.max("outcome").alias("outcome"), *sum_columns("record_count", "flagged_count")
    )
