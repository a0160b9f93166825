"""Rounding based on exact arithmetic, so results don't depend on floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_to_decimal(score: Column) -> Column:
    """Cast a score to decimal so that it can be summed exactly."""
    return score.try_cast("decimal(22,15)")


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Divide an integer or decimal by a count, rounding the exact ratio half up; null if the count is 0."""
    scale = 10**decimal_places
    scaled_ratio = F.call_function(
        "div", F.abs(numerator) * (2 * scale) + denominator, denominator * 2
    )
    return F.when(
        denominator > 0,
        F.when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale,
    )
