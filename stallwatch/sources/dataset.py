"""Read a dataset directory that stores the marketplace tables as `<name>.parquet` files or directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallwatch import files, schemas
from stallwatch.plans.exports import DatabaseExport
from stallwatch.sources.lake import Lake, WorkingLake
from stallwatch.sources.log import FileSource, Replay
from stallwatch.workspace import allocate_folder


def get_table_path(dataset_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset directory."""
    return f"{dataset_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, table_name: str) -> DataFrame:
    """Read one of `schemas.TABLES` with its declared schema."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        get_table_path(dataset_dir, table_name)
    )


def read_export(spark: SparkSession, dataset_dir: str) -> DatabaseExport:
    """Read all tables of the database export."""
    return DatabaseExport(
        *(read_table(spark, dataset_dir, name) for name in DatabaseExport._fields)
    )


def stream_table(spark: SparkSession, dataset_dir: str, table_name: str) -> FileSource:
    """Return a streaming source for one of `schemas.TABLES`, with no ordering guarantee."""
    return FileSource(
        spark, get_table_path(dataset_dir, table_name), schemas.TABLES[table_name]
    )


def replay_table(
    spark: SparkSession, dataset_dir: str, table_name: str, topics: Sequence[str]
) -> Replay:
    """Return a streaming source that replays `topics` from a table of log messages in broker timestamp order."""
    return Replay(
        spark,
        get_table_path(dataset_dir, table_name),
        allocate_folder(spark, "inbox"),
        schemas.TABLES[table_name],
        topics=topics,
    )


def open_stored_lake(spark: SparkSession, dataset_dir: str) -> Lake:
    """Open the dataset's `raw_lake` for reading, whether it is partitioned by topic or unpartitioned."""
    path = get_table_path(dataset_dir, "raw_lake")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no lake at {path}")
    return Lake(spark, path)


def create_working_lake(spark: SparkSession, dataset_dir: str) -> WorkingLake:
    """Create a copy of the dataset's lake, partitioned by topic, date and hour, for jobs that modify a lake."""
    lake = WorkingLake(spark)
    lake.append(open_stored_lake(spark, dataset_dir).read())
    return lake
