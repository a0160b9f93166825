"""Tracking of a log consumer's committed offsets and health metrics, including while it is idle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.functions import times
from stallwatch.operators import quantiles
from stallwatch.operators.frames import sum_columns, union_all
from stallwatch.sources.tables import AppendTable, KeyedTable
from stallwatch.streaming.job import Batch

# `schemas.SERVICE_METRICS` with counts widened to bigint so that large batches don't overflow them.
METRICS_SCHEMA = schemas.SERVICE_METRICS.replace(" int", " bigint")

_LAG = "high_offset - greatest(committed_offset, low_offset) AS lag"
_PERCENTILE_COLUMNS = ("latency_p50_ms", "latency_p95_ms")


class ConsumerProgress:
    """Maintains one consumer's `offsets` (`schemas.OFFSET_SNAPSHOTS`, latest snapshot only) and `metrics` tables."""

    def __init__(self, spark: SparkSession, root: str, service: str, group: str):
        self.service, self.group = service, group
        self.offsets = KeyedTable(
            spark, f"{root}/offsets", schemas.OFFSET_SNAPSHOTS, schemas.LOG_PARTITION
        )
        self.metrics = AppendTable(spark, f"{root}/metrics", METRICS_SCHEMA)
        self._idle_metrics = AppendTable(spark, f"{root}/idle_metrics", METRICS_SCHEMA)
        self._has_reported = False

    def readings(self) -> DataFrame:
        """Return the union of the per-batch `metrics` and those recorded while idle."""
        return self.metrics.read().unionByName(self._idle_metrics.read())

    def commit(
        self, messages: DataFrame, offset_ranges: DataFrame, batch: Batch
    ) -> DataFrame:
        """Commit the offsets of a batch's `messages` along with the log's `offset_ranges`, and return the snapshot."""
        processed_offsets = messages.selectExpr(
            *schemas.LOG_PARTITION,
            "kafka_offset AS low_offset",
            "kafka_offset + 1 AS committed_offset",
        )
        snapshot = (
            union_all(
                [
                    self.offsets.read(before=batch.id),
                    processed_offsets,
                    offset_ranges.withColumn("retained", F.col("low_offset")),
                ]
            )
            .groupBy(*schemas.LOG_PARTITION)
            .agg(
                F.expr(
                    "coalesce(max(retained), min(low_offset), max(high_offset)) AS low_offset"
                ),
                F.expr(
                    "coalesce(max(committed_offset), min(low_offset), max(high_offset)) AS committed_offset"
                ),
                F.expr(
                    "greatest(max(high_offset), max(committed_offset)) AS high_offset"
                ),
            )
            .withColumns(
                {
                    "taken_at": times.timestamp_literal(times.utc_now()),
                    "consumer_group": F.lit(self.group),
                }
            )
        )
        return self.offsets.write(batch.id, snapshot)

    def report(
        self,
        counts: DataFrame,
        offsets: DataFrame,
        batch: Batch,
        latencies: DataFrame | None = None,
    ) -> None:
        """Append the batch's metrics, aggregated from `events` and `errors` counts, committed `offsets` and `latency_ms`."""
        metric_dfs = [
            counts,
            offsets.selectExpr(
                _LAG, *(f"double(NULL) AS {name}" for name in _PERCENTILE_COLUMNS)
            ),
        ]
        if latencies is not None:
            metric_dfs.append(_compute_exact_percentiles(latencies))
        percentiles = (F.max(name).alias(name) for name in _PERCENTILE_COLUMNS)
        metrics = union_all(metric_dfs).agg(
            *sum_columns("events", "errors", "lag"), *percentiles
        )
        metrics = metrics.withColumn(
            "events_per_sec", F.col("events") / batch.seconds()
        )
        self.metrics.write(batch.id, self._dated(metrics))
        self._has_reported = True

    def report_if_idle(self, offset_ranges: DataFrame) -> None:
        """Append a metrics row with only the lag behind `offset_ranges`, unless a batch reported since the last call."""
        has_reported, self._has_reported = self._has_reported, False
        if not has_reported:
            max_offsets = (
                F.max(name).alias(name)
                for name in ("low_offset", "committed_offset", "high_offset")
            )
            lags = (
                union_all([self.offsets.read(), offset_ranges])
                .groupBy(*schemas.LOG_PARTITION)
                .agg(*max_offsets)
                .selectExpr(_LAG)
            )
            idle_defaults = dict.fromkeys(
                ("events", "events_per_sec", "errors"), F.lit(0)
            )
            idle_defaults |= dict.fromkeys(_PERCENTILE_COLUMNS, F.lit(None))
            self._idle_metrics.append(
                self._dated(lags.agg(*sum_columns("lag")).withColumns(idle_defaults))
            )

    def _dated(self, metrics: DataFrame) -> DataFrame:
        return metrics.withColumns(
            {
                "ts": times.timestamp_literal(times.utc_now()),
                "service": F.lit(self.service),
            }
        )


def _compute_exact_percentiles(latencies: DataFrame) -> DataFrame:
    histogram = latencies.groupBy(F.col("latency_ms").alias("value")).agg(
        F.count("*").alias("weight")
    )
    ranked = quantiles.with_ranks(
        histogram.withColumn("reading", F.lit(0)), ["reading"]
    )
    return ranked.agg(
        quantiles.doubled_median() / 2, quantiles.exclusive_percentile(95)
    ).toDF(*_PERCENTILE_COLUMNS)
