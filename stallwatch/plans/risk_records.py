"""Scoring of risk records and their serialization to and from the risk topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions import json_values as js, times
from stallwatch.functions.rounding import rounded_ratio
from stallwatch.functions.scoring import sort_flags, risk_score, risk_status
from stallwatch.operators.frames import last_per_key, with_evaluated
from stallwatch.rules import Limits

_RISK_FIELDS = {
    "listing_id": "bigint",
    "seller_id": "bigint",
    "risk_score": "double",
    "flags": "array<string>",
    "status": "string",
    "source_partition": "int",
    "source_offset": "bigint",
    "event_ts_ms": "bigint",
    "latency_ms": "bigint",
}


def with_score(flagged: DataFrame, config: Limits = Limits()) -> DataFrame:
    """Add `risk_score` and `status` columns derived from `flags`."""
    scored = flagged.withColumn(
        "risk_score", risk_score(F.col("flags"), config.weights)
    )
    return scored.withColumn("status", risk_status(F.col("risk_score"), config))


def with_flags_and_score(
    events: DataFrame,
    raised_flags: DataFrame,
    keys: Sequence[str],
    config: Limits = Limits(),
) -> DataFrame:
    """Add `flags`, `risk_score` and `status` to events, collecting each `flag` in `raised_flags` by `keys`."""
    flags = raised_flags.groupBy(*keys).agg(F.collect_set("flag").alias("flags"))
    flagged = events.join(flags, list(keys), "left").withColumn(
        "flags", sort_flags(F.col("flags"))
    )
    return with_score(flagged, config)


def rescore(risk_events: DataFrame, config: Limits = Limits()) -> DataFrame:
    """Rescore stored flags with the current weights and report whether each event's status changed."""
    rescored = with_score(risk_events.withColumnRenamed("status", "old_status"), config)
    return rescored.selectExpr(
        "risk_event_id",
        "listing_id",
        "risk_score",
        "status",
        "old_status",
        "status != old_status AS status_changed",
    )


def compute_status_precision(
    risk_events: DataFrame, verdicts: DataFrame, config: Limits = Limits()
) -> DataFrame:
    """Compute event counts and the upheld rate of decided verdicts, grouped by stored and rescored status.

    Where the two statuses differ, the rate shows whether the current weights reclassified the right events.
    """
    reviewed = rescore(risk_events, config).join(verdicts, "risk_event_id", "left")
    return reviewed.groupBy("old_status", "status").agg(
        F.count("*").alias("events"),
        F.count("upheld").alias("decided"),
        rounded_ratio(F.count_if("upheld"), F.count("upheld"), 4).alias("upheld_rate"),
    )


def with_message(records: DataFrame) -> DataFrame:
    """Add columns that serialize each record as a JSON message for the risk topic, keyed by listing ID."""
    passthrough_cols = [
        name for name in (*_RISK_FIELDS, "op") if name in records.columns
    ]
    payload = F.struct(
        *passthrough_cols,
        times.epoch_ms(F.col("event_ts")).alias("event_ts_ms"),
        times.epoch_ms(F.col("processed_at")).alias("processed_ts_ms"),
    )
    return records.withColumns(
        {
            "topic": F.lit(schemas.RISK_TOPIC),
            "message_key": F.col("listing_id").cast("string"),
            "message_value": F.to_json(payload),
        }
    )


def parse_risk_records(lake: DataFrame) -> DataFrame:
    """Parse the lake's risk messages, keeping their Kafka positions. Missing or mistyped fields become null."""
    record = js.parse_object(F.col("after_json"), js.strict_fields_ddl(_RISK_FIELDS))
    messages = with_evaluated(
        lake.filter(F.col("topic") == schemas.RISK_TOPIC), record=record
    )
    typed = with_evaluated(messages, **js.extract_strict_values("record", _RISK_FIELDS))
    event_ts = times.from_epoch_ms(F.col("event_ts_ms")).alias("event_ts")
    return typed.select(*schemas.LOG_ORDER, *_RISK_FIELDS, event_ts).drop("event_ts_ms")


def get_latest_per_listing(records: DataFrame) -> DataFrame:
    """Return the latest record for each listing, by Kafka log order."""
    return last_per_key(
        records.filter("listing_id IS NOT NULL"), ["listing_id"], schemas.LOG_ORDER
    )
