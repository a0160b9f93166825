"""Price churn detection: many price edits to one listing within an hour of the first edit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions import kernels
from stallwatch.operators import graph
from stallwatch.operators.joins import lookup_join
from stallwatch.operators.scans import scan_groups
from stallwatch.operators.timeline import Timeline
from stallwatch.rules import Limits
from stallwatch.schemas import ARRIVAL_ORDER
from stallwatch.workspace import materialize

_WINDOW_KEY = ("listing_id", "window_start_ms")


def assign_edit_windows(edits: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add each edit's `window_start_ms`, its `edit_number` within that window, and `is_churn`.

    A window starts at a listing's first edit, and the next starts at the first edit after it expires. `edits`
    must have `listing_id`, `ARRIVAL_ORDER` and `weight`, and is scanned several times. It holds a single batch
    of edits, each with weight 1. A window still open from earlier batches is represented by one row at the
    window's start time, weighted by its edit count so far.
    """
    timeline = Timeline(edits, ["listing_id"], ARRIVAL_ORDER)
    window_ms = limits.churn_window_seconds * 1000
    window_start_kernel = kernels.window_start_times("kafka_ts_ms", window_ms)
    window_spec = Window.partitionBy(*_WINDOW_KEY).orderBy(*ARRIVAL_ORDER)
    windowed = scan_groups(
        edits.filter(~timeline.is_hot()),
        ["listing_id"],
        ARRIVAL_ORDER,
        window_start_kernel,
        "window_start_ms bigint",
    ).withColumn("edit_number", F.sum("weight").over(window_spec))
    if timeline.block_count:
        hot_key_edits = materialize(
            _with_window_start(
                materialize(edits.filter(timeline.is_hot())), timeline, window_ms
            )
        )
        window_timeline = Timeline(hot_key_edits, _WINDOW_KEY, ARRIVAL_ORDER)
        windowed = windowed.unionByName(
            window_timeline.running_sum(hot_key_edits, edit_number=F.col("weight"))
        )
    return windowed.withColumn("is_churn", F.col("edit_number") >= limits.churn_edits)


def _with_window_start(
    edits: DataFrame, timeline: Timeline, window_ms: int
) -> DataFrame:
    """Add `window_start_ms` for hot keys, i.e. listings with too many edits for one task.

    Each edit timestamp gets an edge to the first one at least `window_ms` later. The window starts are the
    nodes reachable from the listing's first edit.
    """
    time_points = materialize(
        edits.select("listing_id", "kafka_ts_ms").distinct()
    ).selectExpr(
        "*", f"stack(2, kafka_ts_ms + {window_ms}, 0, kafka_ts_ms, 1) AS (at, is_edit)"
    )
    node = F.struct("listing_id", "kafka_ts_ms")
    edges = (
        Timeline(time_points, ["listing_id"], ["at", "is_edit"])
        .following(time_points, successor=F.when(F.col("is_edit") == 1, node))
        .filter("is_edit = 0 AND successor IS NOT NULL")
        .select(node.alias("node"), "successor")
    )
    start_nodes = (
        edits.groupBy("listing_id")
        .agg(F.min_by(node, F.struct(*ARRIVAL_ORDER)).alias("node"))
        .select("node")
    )
    window_starts = graph.find_reachable_nodes(start_nodes, edges).selectExpr(
        "node.*", "node.kafka_ts_ms AS opens"
    )
    edits_with_starts = materialize(
        lookup_join(edits, window_starts, ["listing_id", "kafka_ts_ms"], "left")
    )
    return timeline.latest(edits_with_starts, window_start_ms=F.col("opens")).drop(
        "opens"
    )
