"""Read and write benchmarks (median prices per category and location) as CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch import schemas

_BENCHMARK_KEY = ["category", "location"]

# Locations are matched exactly, so whitespace, quotes and line breaks must survive the round trip.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_benchmarks(benchmarks: DataFrame, path: str) -> None:
    """Export benchmarks to a new directory of CSV files."""
    benchmarks.select(*_BENCHMARK_KEY, "median_price").write.options(
        **_CSV_OPTIONS, quoteAll="true"
    ).csv(path)


def read_benchmarks(spark: SparkSession, path: str) -> DataFrame:
    """Read benchmarks, failing on a header mismatch, a malformed price or a duplicate (category, location) key."""
    reader = spark.read.schema(schemas.BENCHMARK_PRICES).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
    )
    benchmarks = reader.csv(path).fillna("", _BENCHMARK_KEY)
    duplicate = benchmarks.groupBy(*_BENCHMARK_KEY).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{path} has several prices for {duplicate.category!r} in {duplicate.location!r}"
        )
    return benchmarks
