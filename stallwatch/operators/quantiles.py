"""Exact quantiles per group, without collecting a group's values in memory.

Spark's `percentile` keeps every distinct value of a group in one task's memory. Here a group is a histogram,
with one row per integer `value` and its `weight`. `with_ranks` computes each row's cumulative rank, and the
aggregates below select the one or two rows they need.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.timeline import Timeline
from stallwatch.workspace import materialize


def with_ranks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative rank and group size that the quantile aggregates need when grouping by `keys`."""
    histogram = materialize(histogram)
    timeline = Timeline(histogram, keys, ["value"])
    ranked = timeline.running_sum(histogram, _last_rank=F.col("weight"))
    return timeline.total(timeline.settled(ranked), _size=F.col("weight"))


def _value_at_rank(rank: str) -> Column:
    return F.expr(
        f"max(CASE WHEN {rank} BETWEEN _last_rank - weight + 1 AND _last_rank THEN value END)"
    )


def _interpolate_at_rank(scaled_rank: str) -> Column:
    """Linearly interpolate or extrapolate from the two values nearest a fractional rank (scaled by 100)."""
    lower_rank = f"greatest(least(({scaled_rank}) div 100, _size - 1), 1)"
    lower, upper = (
        _value_at_rank(rank).cast("double")
        for rank in (lower_rank, f"least({lower_rank} + 1, _size)")
    )
    return (
        lower
        + (upper - lower) * F.expr(f"max({scaled_rank} - 100 * {lower_rank})") / 100
    )


def doubled_median() -> Column:
    """Return twice the median, as an exact integer."""
    return _value_at_rank("(_size + 1) div 2") + _value_at_rank("_size div 2 + 1")


def inclusive_percentile(percent: int) -> Column:
    """Return the value at rank 1 + p(n - 1), matching SQL's `percentile_cont`."""
    return _interpolate_at_rank(f"100 + {percent} * (_size - 1)")


def exclusive_percentile(percent: int) -> Column:
    """Return the value at rank p(n + 1). For small groups, this extrapolates beyond the minimum or maximum."""
    return _interpolate_at_rank(f"{percent} * (_size + 1)")
