"""Sequential scans over bounded groups of rows, for logic that window functions can't express."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwatch.functions import kernels
from stallwatch.operators.timeline import Timeline
from stallwatch.session import get_setting


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scan: kernels.GroupScan,
    new_columns_ddl: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply `scan` to each group's rows sorted by `order`, adding the columns declared in `new_columns_ddl`.

    The caller must bound group size by including a block or chunk in `keys`. Unlike `applyInPandas`, one Python call
    handles thousands of small groups. Set `num_partitions` if the scan is expensive relative to its input size.
    """
    partitioned = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    grouped = partitioned.sortWithinPartitions(*keys, *order).withColumn(
        "_group", F.xxhash64(*keys)
    )
    new_columns = StructType.fromDDL(new_columns_ddl)
    schema = StructType(grouped.schema.fields + new_columns.fields)
    return grouped.mapInArrow(
        kernels.map_complete_groups(scan, "_group", new_columns.names), schema
    ).drop("_group")


def trailing_median(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    window_size: int,
    min_periods: int,
) -> DataFrame:
    """Add the exact `median` and count (`history_size`) of up to `window_size` preceding values per key.

    The data is concentrated in a few keys, so each key's rows are numbered and split into chunks. Each chunk
    also gets a copy of the preceding `window_size` rows.
    """
    chunk_size = max(get_setting(df.sparkSession, "blockRows"), window_size)
    numbered = Timeline(df, keys, order).running_sum(df, _number=F.lit(1))
    primary_chunk, last_chunk = (
        F.expr(f"(_number - 1 + {offset}) div {chunk_size}")
        for offset in (0, window_size)
    )
    chunks = numbered.withColumn(
        "_chunk", F.explode(F.sequence(primary_chunk, last_chunk))
    )
    median_kernel = kernels.trailing_medians(value_column, window_size, min_periods)
    return (
        scan_groups(
            chunks, [*keys, "_chunk"], ["_number"], median_kernel, "median double"
        )
        .where(F.col("_chunk") == primary_chunk)
        .withColumn(
            "history_size",
            F.least(F.col("_number") - 1, F.lit(window_size)).cast("int"),
        )
        .drop("_number", "_chunk")
    )
