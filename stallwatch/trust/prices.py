"""Price outlier detection, using area benchmarks for property and a rolling median for other categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.functions.scoring import price_flag
from stallwatch.operators import quantiles
from stallwatch.operators.joins import lookup_join
from stallwatch.operators.scans import trailing_median
from stallwatch.rules import Limits

IS_BENCHMARKED = f"category = '{rules.BENCHMARKED_CATEGORY}'"
PEER_GROUP_KEY = ("category", "subcategory")
AREA_KEY = ("category", "location")


def _with_price_flag(df: DataFrame, limits: Limits) -> DataFrame:
    return df.withColumn(
        "price_flag", price_flag(F.col("price"), F.col("median_price"), limits)
    )


def compare_to_benchmark(
    df: DataFrame, benchmarks: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return rows in the benchmarked category with their area's `median_price` and their `price_flag`."""
    medians = benchmarks.filter(IS_BENCHMARKED).selectExpr(
        "location", "double(median_price) AS median_price"
    )
    return _with_price_flag(
        lookup_join(df.filter(IS_BENCHMARKED), medians, ["location"], "left"), limits
    )


def compare_to_rolling_median(
    df: DataFrame, order_by: Sequence[str], limits: Limits = Limits()
) -> DataFrame:
    """Return non-benchmarked rows with `price_flag` and the `median_price` and `history_size` of their preceding peers."""
    prices = df.filter(f"NOT {IS_BENCHMARKED}").withColumn(
        "price", F.col("price").cast("double")
    )
    medians = trailing_median(
        prices,
        PEER_GROUP_KEY,
        order_by,
        "price",
        limits.price_history,
        limits.min_price_history,
    )
    return _with_price_flag(medians.withColumnRenamed("median", "median_price"), limits)


def compute_area_medians(listings: DataFrame) -> DataFrame:
    """Compute each area's listing count and exact median price, rounded half up to cents."""
    histogram = listings.groupBy(*AREA_KEY, F.expr("bigint(price * 100) AS value")).agg(
        F.count("*").alias("weight")
    )
    median = (quantiles.doubled_median().cast("decimal(16,0)") / 200).cast(
        "decimal(12,2)"
    )
    ranked = quantiles.with_ranks(histogram, AREA_KEY)
    return ranked.groupBy(*AREA_KEY).agg(
        F.sum("weight").alias("listing_count"), median.alias("median_price")
    )
