"""Queries that calibrate benchmarks, weights and models from marketplace data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwatch.learning.expected_price import predict_expected_prices
from stallwatch.learning.flag_weights import fit_flag_weights
from stallwatch.learning.lead_propensity import predict_lead_probabilities
from stallwatch.plans import risk_records
from stallwatch.queries import defaults
from stallwatch.sources.benchmarks import read_benchmarks, write_benchmarks
from stallwatch.sources.dataset import read_table
from stallwatch.trust import prices
from stallwatch.workspace import materialize, allocate_folder


def benchmark_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recomputed median prices to a benchmark file and return its contents alongside the old benchmarks."""
    new_benchmarks = materialize(
        prices.compute_area_medians(read_table(spark, data_dir, "listings"))
    )
    path = allocate_folder(spark, "benchmarks")
    write_benchmarks(new_benchmarks, path)
    old_benchmarks = read_table(spark, data_dir, "benchmark_prices").withColumnRenamed(
        "median_price", "old_median_price"
    )
    join_keys = list(prices.AREA_KEY)
    return (
        new_benchmarks.drop("median_price")
        .join(read_benchmarks(spark, path), join_keys, "left")
        .join(old_benchmarks, join_keys, "left")
    )


def flag_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit flag weights to moderator verdicts."""
    return fit_flag_weights(
        read_table(spark, data_dir, "risk_events"),
        read_table(spark, data_dir, "review_verdicts"),
    )


def status_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often moderators upheld events, by stored status and status under the current weights."""
    verdicts = read_table(spark, data_dir, "review_verdicts")
    return risk_records.compute_status_precision(
        read_table(spark, data_dir, "risk_events"), verdicts
    )


def expected_price_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = defaults.PRICE_TRAIN_CUTOFF,
) -> DataFrame:
    """Predict each listing's expected price and flag listings priced far from it."""
    return predict_expected_prices(
        read_table(spark, data_dir, "listings"), learn_before
    )


def lead_propensity(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = defaults.LEAD_TRAIN_CUTOFF,
    test_before: datetime = defaults.LEAD_TEST_CUTOFF,
) -> DataFrame:
    """Return each listing's predicted probability of a lead in its first week, alongside the actual outcome."""
    listings, interactions = (
        read_table(spark, data_dir, name)
        for name in ("listings", "listing_interactions")
    )
    return predict_lead_probabilities(listings, interactions, train_before, test_before)
