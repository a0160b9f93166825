"""Lake maintenance: bootstrapping, partition summaries, backfills and compaction."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.operators import offsets
from stallwatch.operators.frames import first_per_key, sum_columns, union_all
from stallwatch.plans import reconciliation
from stallwatch.plans.changes import with_archive_columns, with_arrival_hour
from stallwatch.plans.exports import DatabaseExport, to_snapshot_rows
from stallwatch.sources.lake import LAKE_PARTITION_COLUMNS, Lake, WorkingLake
from stallwatch.sources.tables import SnapshotTable
from stallwatch.workspace import materialize


class MessageLossError(RuntimeError):
    """Raised when a compacted lake does not contain the same messages as the original."""


def bootstrap(lake: Lake, export: DatabaseExport, exported_at: datetime) -> None:
    """Load a database export into the lake as snapshot rows, without a shuffle or a sort.

    Tables are appended separately because Spark sorts each task's rows by the partition columns unless it knows they
    are constant. If interrupted between tables, a rerun completes the load, with duplicates as the only side effect.
    """
    tables = {
        schemas.SELLERS_TOPIC: export.sellers,
        schemas.LISTINGS_TOPIC: export.listings,
        schemas.INTERACTIONS_TOPIC: export.listing_interactions,
    }
    for topic, df in tables.items():
        lake.append_arranged(to_snapshot_rows(df, topic, exported_at), order=())


def _partition_offset_bitmaps(lake: DataFrame, *aggregations: Column) -> DataFrame:
    """Encode each lake partition's offsets as bitmap words (`bits`), computing `aggregations` for each word."""
    grouped = lake.groupBy(
        *LAKE_PARTITION_COLUMNS,
        "kafka_partition",
        offsets.offset_word_index("kafka_offset").alias("word"),
    )
    return grouped.agg(
        F.bit_or(offsets.offset_bitmask("kafka_offset")).alias("bits"), *aggregations
    )


def summarize_partitions(lake: DataFrame) -> DataFrame:
    """Return the row count, distinct message count and Kafka timestamp range of each lake partition."""
    aggregations = (
        "count(*) AS row_count",
        "min(kafka_ts_ms) AS first_ms",
        "max(kafka_ts_ms) AS last_ms",
    )
    return (
        _partition_offset_bitmaps(lake, *map(F.expr, aggregations))
        .groupBy(*LAKE_PARTITION_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.bit_count("bits")).alias("message_count"),
            F.min("first_ms").alias("first_kafka_ts_ms"),
            F.max("last_ms").alias("last_kafka_ts_ms"),
        )
    )


def backfill_missing_messages(
    lake: Lake,
    cutoffs: DataFrame,
    messages: DataFrame,
    recovered: DataFrame,
    gaps_table: SnapshotTable,
) -> DataFrame:
    """Backfill missing offsets below `cutoffs` from log `messages`, falling back to `recovered` lake rows.

    Ranges found in neither source are written to `gaps_table`. Only currently missing messages are appended, so it is
    safe to rerun after an interruption. Returns the outcome for each missing range.
    """
    existing = lake.read()
    existing_ids = materialize(existing.select(*schemas.MESSAGE_ID))
    missing_ranges = materialize(
        reconciliation.find_missing_ranges(cutoffs, existing_ids)
    )

    def select_missing(df: DataFrame, preference: int) -> DataFrame:
        missing_df = offsets.exclude_offsets(
            reconciliation.filter_below_cutoff(df, cutoffs),
            offsets.build_offset_bitmaps(existing_ids),
        )
        return missing_df.withColumn("preference", F.lit(preference))

    log_rows = with_archive_columns(
        with_arrival_hour(
            select_missing(messages.filter("message_value IS NOT NULL"), 0)
        )
    )
    restored = first_per_key(
        union_all([log_rows, select_missing(recovered, 1)]),
        schemas.MESSAGE_ID,
        ["preference"],
    )
    lake.append(materialize(restored.select(*existing.columns)))
    remaining_ranges = gaps_table.replace(
        reconciliation.find_missing_ranges(cutoffs, lake.read())
    )
    return reconciliation.build_repair_report(missing_ranges, remaining_ranges)


def compact_into(lake: Lake, target: Lake, start_date: date | None = None) -> DataFrame:
    """Write a compacted, deduplicated copy of the lake to an empty `target`, optionally from `start_date` onward.

    The source lake is not modified. The caller must swap in the verified partitions and keep the archiver paused
    until then. Returns a compaction report per topic and day.
    """
    if target.stored_bytes():
        raise FileExistsError(f"there already is a lake at {target.root}")
    initial_bytes = lake.stored_bytes()
    messages = _deduplicate_with_counts(
        lake.read().filter(F.col("dt") >= start_date) if start_date else lake.read()
    )
    target.append(messages.drop("count"))
    report = _verify_compaction(messages, target.read())
    if lake.stored_bytes() != initial_bytes:
        raise MessageLossError(
            f"{lake.root} was written to meanwhile, so {target.root} must not replace it"
        )
    return report


def compact(lake: WorkingLake) -> DataFrame:
    """Compact and deduplicate the lake's partitions in place, and return a report per topic and day.

    New files are written alongside the old ones, which are deleted only after their offsets are verified to match.
    An interruption leaves extra duplicates at worst, and concurrently appended rows are preserved.
    """
    existing = lake.read()
    messages = _deduplicate_with_counts(existing)
    lake.append(messages.drop("count"))
    new_files = set(lake.read().inputFiles()) - set(existing.inputFiles())
    report = _verify_compaction(
        messages, lake.read({uri.rpartition("/")[2] for uri in new_files})
    )
    lake.remove(existing)
    return report


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate messages and count their occurrences in one pass, since scanning many small files is expensive."""
    first_values = (
        F.first(column).alias(column)
        for column in df.columns
        if column not in schemas.MESSAGE_ID
    )
    grouped = df.repartition(*schemas.MESSAGE_ID).groupBy(*schemas.MESSAGE_ID)
    return materialize(grouped.agg(*first_values, F.count("*").alias("count")))


def _verify_compaction(counted_messages: DataFrame, compacted: DataFrame) -> DataFrame:
    report = materialize(_build_compaction_report(counted_messages, compacted))
    if not report.filter("differing > 0").isEmpty():
        raise MessageLossError(
            "the new files don't hold the offsets of the old ones, which were all kept"
        )
    return report.selectExpr(
        "topic",
        "dt",
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS copies_removed",
        "files_after",
    )


def _build_compaction_report(
    counted_messages: DataFrame, compacted: DataFrame
) -> DataFrame:
    """Count rows before and after compaction, new files and mismatched offsets per topic and day."""
    bitmaps_before = _partition_offset_bitmaps(
        counted_messages, F.sum("count").alias("rows_before")
    )
    positions = materialize(
        compacted.select(
            *LAKE_PARTITION_COLUMNS,
            *schemas.POSITION,
            F.input_file_name().alias("file"),
        )
    )
    bitmap_diffs = (
        union_all(
            [
                bitmaps_before,
                _partition_offset_bitmaps(positions, F.count("*").alias("rows_after")),
            ]
        )
        .groupBy(*LAKE_PARTITION_COLUMNS, "kafka_partition", "word")
        .agg(
            *sum_columns("rows_before", "rows_after"),
            F.bit_count(F.bit_xor("bits")).alias("differing"),
        )
    )
    new_files = (
        positions.select("topic", "dt", "file")
        .distinct()
        .withColumn("files_after", F.lit(1))
    )
    by_topic_day = union_all([bitmap_diffs, new_files]).groupBy("topic", "dt")
    return by_topic_day.agg(
        *sum_columns("rows_before", "rows_after", "files_after", "differing")
    )
