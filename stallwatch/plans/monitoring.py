"""Metrics for the operations dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import rules, schemas
from stallwatch.functions import times
from stallwatch.functions.scoring import has_any_flag
from stallwatch.operators import quantiles
from stallwatch.operators.frames import last_per_key, sum_columns, union_all
from stallwatch.operators.timeline import Timeline
from stallwatch.plans.changes import IS_SCORED
from stallwatch.workspace import materialize

METRICS_WINDOW_SECONDS = 5
_METRICS_WINDOW_MS = METRICS_WINDOW_SECONDS * 1000
WINDOW_START_EXPR = (
    f"kafka_ts_ms - pmod(kafka_ts_ms, {_METRICS_WINDOW_MS}) AS window_ms"
)

# Partial aggregates per window and latency `value`, used to compute the detector metrics.
METRIC_SUMS_SCHEMA = (
    "window_ms bigint, value bigint, weight bigint, events bigint, errors bigint"
)


def get_latest_service_metrics(service_metrics: DataFrame) -> DataFrame:
    """Return the latest metrics row for each service, breaking ties by the highest metric values."""
    order_cols = [
        "ts",
        "events_per_sec",
        "lag",
        "latency_p50_ms",
        "latency_p95_ms",
        "errors",
    ]
    return last_per_key(
        service_metrics.select("service", *order_cols), ["service"], order_cols
    )


def get_latest_reconciliation(recon_results: DataFrame) -> DataFrame:
    """Return the latest reconciliation result for each topic, breaking ties by the largest mismatch."""
    count_cols = [
        "kafka_events",
        "s3_events",
        "warehouse_events",
        "s3_duplicates",
        "pending_events",
    ]
    latest = last_per_key(
        recon_results, ["topic"], ["run_at", "mismatch", *count_cols, "status"]
    )
    return latest.select("topic", "run_at", *count_cols, "mismatch", "status")


def headline(service_metrics: DataFrame, recon_results: DataFrame) -> DataFrame:
    """Return one row with the detector's latest non-null p95 latency, total errors and open mismatches."""
    metrics = service_metrics.selectExpr(
        "errors AS total_errors",
        "if(service = 'detector' AND latency_p95_ms IS NOT NULL, struct(ts, latency_p95_ms), NULL) AS latency",
    )
    mismatches = get_latest_reconciliation(recon_results).selectExpr(
        "mismatch AS open_mismatches"
    )
    return union_all([metrics, mismatches]).agg(
        F.expr("max(latency).latency_p95_ms AS latest_p95_ms"),
        *sum_columns("total_errors", "open_mismatches"),
    )


def build_metric_series(
    service_metrics: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Unpivot the metrics between `start` and `end` to long format. Only the detector reports latencies."""
    metrics = ["events_per_sec", "lag", "latency_p50_ms", "latency_p95_ms"]
    return (
        service_metrics.filter(
            F.col("ts").between(
                times.timestamp_literal(start), times.timestamp_literal(end)
            )
        )
        .withColumns({metric: F.col(metric).cast("double") for metric in metrics})
        .unpivot(["ts", "service"], metrics, "metric", "metric_value")
        .filter("service = 'detector' OR NOT startswith(metric, 'latency')")
    )


def alerts_per_minute(risk_events: DataFrame) -> DataFrame:
    """Count events by alert type per minute of processing time. Also supports streaming DataFrames."""
    flags_by_alert = {
        "duplicates": rules.DUPLICATE_FLAGS,
        "price_anomalies": rules.PRICE_FLAGS,
        "seller_velocity": ["seller_velocity"],
        "shared_phone": ["shared_phone"],
    }
    return risk_events.groupBy(
        times.minute_start(F.col("processed_at")).alias("minute_start")
    ).agg(
        *(
            F.count_if(has_any_flag(F.col("flags"), *flags)).alias(alert)
            for alert, flags in flags_by_alert.items()
        )
    )


def count_statuses_per_minute(risk_events: DataFrame) -> DataFrame:
    """Count scored events by status per minute of processing time."""
    minute = times.minute_start(F.col("processed_at")).alias("minute_start")
    return risk_events.groupBy(minute, "status").agg(F.count("*").alias("scored"))


def estimate_daily_latency(risk_events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate daily latency percentiles in bounded memory, with a relative rank error of at most 1 / `accuracy`."""
    percentiles = (50, 95, 99)
    daily = risk_events.groupBy(F.expr("date(event_ts) AS event_date")).agg(
        F.expr("count(*) AS scored"),
        F.expr("bigint(max(latency_ms)) AS max_ms"),
        F.percentile_approx(
            "latency_ms", [pct / 100 for pct in percentiles], accuracy
        ).alias("estimates"),
    )
    estimates = (
        f"double(estimates[{index}]) AS p{pct}_ms"
        for index, pct in enumerate(percentiles)
    )
    return daily.selectExpr("event_date", "scored", "max_ms", *estimates)


def compute_partition_latency(risk_events: DataFrame) -> DataFrame:
    """Compute the exact p50 and p95 latency per Kafka partition to help identify lagging partitions."""
    latencies = risk_events.groupBy(
        "source_partition", F.expr("bigint(latency_ms) AS value")
    )
    ranked = quantiles.with_ranks(
        latencies.agg(F.count("*").alias("weight")), ["source_partition"]
    )
    return ranked.groupBy("source_partition").agg(
        F.sum("weight").alias("scored"),
        (quantiles.doubled_median() / 2).alias("p50_ms"),
        quantiles.inclusive_percentile(95).alias("p95_ms"),
    )


def to_metric_sums(changes: DataFrame) -> DataFrame:
    """Aggregate decoded changes into `METRIC_SUMS_SCHEMA` rows, windowed by broker timestamp.

    Snapshot records carry old commit timestamps, so they are excluded from latency.
    """
    latencies = changes.selectExpr(
        WINDOW_START_EXPR,
        f"if({IS_SCORED} AND op != 'r', try_subtract(kafka_ts_ms, source_ts_ms), NULL) AS latency",
        "error",
    )
    return latencies.groupBy("window_ms", F.expr("zeroifnull(latency) AS value")).agg(
        F.expr("count(latency) AS weight"),
        F.expr("count_if(error IS NULL) AS events"),
        F.expr("count(error) AS errors"),
    )


def compute_detector_metrics(metric_sums: DataFrame) -> DataFrame:
    """Compute throughput, error counts and exact latency percentiles per window.

    `metric_sums` must match `METRIC_SUMS_SCHEMA` and have one row per window and value.
    """
    metrics = (
        quantiles.with_ranks(metric_sums, ["window_ms"])
        .groupBy("window_ms")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr(f"sum(events) / {METRICS_WINDOW_SECONDS} AS events_per_sec"),
            F.expr("sum(errors) AS errors"),
            (quantiles.doubled_median() / 2).alias("latency_p50_ms"),
            quantiles.exclusive_percentile(95).alias("latency_p95_ms"),
        )
    )
    return metrics.select(
        times.from_epoch_ms(F.col("window_ms")).alias("window_start"),
        *metrics.columns[1:],
    )


def generate_new_windows(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Generate every `window_ms` needed to extend the `existing` range, at either end, to cover `added`."""
    (old_min, old_max), (new_min, new_max) = (
        df.agg(F.min("window_ms"), F.max("window_ms")).first()
        for df in (existing, added)
    )
    if new_min is None:
        bounds = [(0, -1)]
    else:
        bounds = (
            [(new_min, new_max)]
            if old_min is None
            else [
                (new_min, old_min - _METRICS_WINDOW_MS),
                (old_max + _METRICS_WINDOW_MS, new_max),
            ]
        )
    ranges = (
        existing.sparkSession.range(low, max(low, high + 1), _METRICS_WINDOW_MS)
        for low, high in bounds
    )
    return union_all(ranges).toDF("window_ms")


def build_service_metrics(
    new_windows: DataFrame,
    detector_metrics: DataFrame,
    archiver_counts: DataFrame,
    consumer_lag: DataFrame,
) -> DataFrame:
    """Combine detector metrics and archiver event counts per window, zero-filling counts for idle `new_windows`.

    Each row gets its consumer group's `total_lag` as of the end of the window.
    """
    window_start = times.from_epoch_ms(F.col("window_ms"))
    metric_dfs = [
        new_windows.select(
            window_start.alias("window_start"),
            F.explode(F.lit(list(schemas.SERVICE_GROUPS))).alias("service"),
        ),
        detector_metrics.withColumn("service", F.lit("detector")),
        archiver_counts.withColumns(
            {"service": F.lit("archiver"), "window_start": window_start}
        ),
    ]
    latency_aggs = (
        F.max(name).alias(name) for name in ("latency_p50_ms", "latency_p95_ms")
    )
    group_by_service = F.create_map(
        *(F.lit(name) for pair in schemas.SERVICE_GROUPS.items() for name in pair)
    )
    window_end = (
        times.epoch_us(F.col("window_start"))
        + METRICS_WINDOW_SECONDS * times.MICROS_PER_SECOND
    )
    metrics = (
        union_all(metric_dfs)
        .groupBy("service", "window_start")
        .agg(*sum_columns("events", "errors"), *latency_aggs)
    )
    metrics = metrics.withColumns(
        {
            "consumer_group": group_by_service[F.col("service")],
            "at": window_end,
            "asks": F.lit(1),
        }
    )
    lag_samples = consumer_lag.withColumns(
        {"at": times.epoch_us(F.col("taken_at")), "asks": F.lit(0)}
    )
    events = materialize(union_all([metrics, lag_samples]))
    with_lag = Timeline(events, ["consumer_group"], ["at", "asks"]).latest(
        events, lag=F.col("total_lag")
    )
    return with_lag.filter("asks = 1").withColumn(
        "events_per_sec", F.col("events") / METRICS_WINDOW_SECONDS
    )
