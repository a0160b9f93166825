"""Spark session setup and the library's tuning settings."""

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.stallwatch."

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These settings only control how work is partitioned; they never affect results.
DEFAULT_SETTINGS = {
    # Average number of rows per block when splitting a hot key's ordered rows.
    "blockRows": 20_000,
    # A similarity bucket with more rows than this is subdivided or tiled.
    "bucketRows": 512,
    # A photo hash belongs to a dense cluster if pairwise comparison with its neighbors would exceed this fan-out factor.
    "roomFanOut": 8,
    # Number of rows per side of each tile used to compare the hashes in a dense cluster.
    "tileRows": 2048,
    # A lake partition with more rows than this is written by multiple tasks.
    "fileRows": 500_000,
    # Maximum rows per intermediate file, so that one task's fan-out can be read back in parallel.
    "stepFileRows": 250_000,
    # On-disk bytes read per core in each micro-batch.
    "batchBytesPerCore": 128 << 20,
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used.

    The library works in any session with adaptive query execution enabled (Spark's default), regardless of time zone.
    """
    builder = SparkSession.builder.appName("stallwatch").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            # A micro-batch uses several hundred generated classes; the default cache size would recompile them every batch.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for `spark.stallwatch.<name>`, or its default if unset."""
    return int(spark.conf.get(SETTING_PREFIX + name, str(DEFAULT_SETTINGS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
