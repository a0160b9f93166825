"""Column expressions for risk scores, risk statuses and price outlier flags."""

from collections.abc import Mapping
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.rules import Limits

# Larger than the rounding error of one division, smaller than the gap between a threshold and any other price ratio.
_RATIO_EPSILON = 1e-14


def has_any_flag(flags: Column, *names: str) -> Column:
    """Return whether `flags` contains any of `names`. Null elements are ignored; a null array returns null."""
    return F.when(
        flags.isNotNull(), F.arrays_overlap(flags, F.lit(list(names))).eqNullSafe(True)
    )


def flag_bitmask(flags: Column) -> Column:
    """Encode the known flags as a bitmask in which bit i represents `rules.FLAGS[i]`."""
    return sum(
        F.when(F.array_contains(flags, name), 1 << bit).otherwise(0)
        for bit, name in enumerate(rules.FLAGS)
    )


def sort_flags(flags: Column) -> Column:
    """Sort the known flags into the order used in risk records. Null input returns an empty array."""
    return F.array_intersect(F.lit(list(rules.FLAGS)), F.coalesce(flags, F.array()))


def _compute_score(bitmask: int, weights: Mapping[str, float]) -> Decimal:
    active_flags = [name for bit, name in enumerate(rules.FLAGS) if bitmask >> bit & 1]
    score = 1 - prod(
        (1 - Decimal(str(weights[name])) for name in active_flags), start=Decimal(1)
    )
    return score.quantize(
        Decimal("0.001"),
        ROUND_DOWN if float(score) in rules.SCORES_ROUNDED_DOWN else ROUND_HALF_UP,
    )


def risk_score(
    flags: Column, weights: Mapping[str, float] = rules.FLAG_WEIGHTS
) -> Column:
    """Return the probability that at least one flag is correct (noisy-OR of the weights), to three decimal places.

    There are only 128 flag combinations, so the scores are precomputed in decimal and looked up by bitmask.
    """
    scores = ", ".join(
        f"{_compute_score(bitmask, weights)}D"
        for bitmask in range(1 << len(rules.FLAGS))
    )
    return F.get(F.expr(f"array({scores})"), flag_bitmask(flags))


def risk_status(score: Column, limits: Limits = Limits()) -> Column:
    """Map a rounded score to OK, WATCH or REVIEW."""
    return (
        F.when(score >= limits.review_score, "REVIEW")
        .when(score >= limits.watch_score, "WATCH")
        .otherwise("OK")
    )


def price_flag(
    price: Column, reference_price: Column, limits: Limits = Limits()
) -> Column:
    """Flag a low or high price outlier; null within the limits (inclusive), or if `reference_price` is null or 0."""
    ratio = F.try_divide(price.cast("double"), reference_price.cast("double"))
    low_flag, high_flag = rules.PRICE_FLAGS
    return F.when(ratio < limits.low_price_ratio - _RATIO_EPSILON, low_flag).when(
        ratio > limits.high_price_ratio + _RATIO_EPSILON, high_flag
    )
