"""The raw data lake: log messages stored at least once as Parquet, partitioned by `topic=/dt=/hour=`."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwatch import files, schemas
from stallwatch.operators.frames import create_local_df
from stallwatch.operators.joins import lookup_join, materialize_for_join
from stallwatch.session import get_setting, get_shuffle_partitions
from stallwatch.workspace import materialize, allocate_folder

LAKE_PARTITION_COLUMNS = ("topic", "dt", "hour")

_MIN_ROWS_PER_TASK = 20_000

# On a mounted file system, Hadoop's hidden checksum files would double the file count. Other stores ignore this.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Repartition so that each small output partition gets one file and large ones are salted across tasks.

    A partition also counts as large if it exceeds the average rows per task, e.g. the hour a backlog is scored in.
    """
    spark = df.sparkSession
    row_counts = materialize(df.groupBy(*partition_cols).count())
    rows_per_task = row_counts.select(
        F.sum("count") / get_shuffle_partitions(spark)
    ).scalar()
    rows_per_file = F.least(
        F.lit(get_setting(spark, "fileRows")),
        F.greatest(rows_per_task, F.lit(_MIN_ROWS_PER_TASK)),
    )
    file_counts = row_counts.select(
        *partition_cols, F.ceil(F.col("count") / rows_per_file).alias("_files")
    )
    large_partitions = materialize_for_join(file_counts.filter("_files > 1"))
    if large_partitions is None:
        return df.repartition(get_shuffle_partitions(spark), *partition_cols)
    salt = F.pmod(F.xxhash64(*salt_cols), F.col("_files"))
    joined_df = lookup_join(df, large_partitions, partition_cols, "left")
    return joined_df.repartition(
        get_shuffle_partitions(spark), *partition_cols, salt
    ).drop("_files")


def append_by_hour(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    order: Sequence[str],
    kind: str,
) -> None:
    """Append `df` to `path`, partitioned by `partition_cols`, with zero-padded hours and files sorted by `order`."""
    padded_df = df.withColumn(
        "hour", F.expr("if(hour BETWEEN 0 AND 9, '0', '') || hour")
    )
    # With the default attempt ID, the commit would also pick up staged files left behind by a killed writer.
    attempt_options = {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}
    writer = padded_df.sortWithinPartitions(*partition_cols, *order).write.options(
        **_NO_CHECKSUM_OPTIONS, **attempt_options
    )
    writer.mode("append").partitionBy(*partition_cols).format(kind).save(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: str, kind: str, **options: str
) -> DataFrame:
    """Read partitioned files with `schema`, matching columns by name. The result is empty if `path` doesn't exist."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .format(kind)
        .load(path, **options)
        .select(*StructType.fromDDL(schema).names)
    )


class Lake:
    """The data lake at `root`, stored as plain partitioned Parquet that any reader can use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self, file_names: Iterable[str] | None = None) -> DataFrame:
        """Read the files that currently exist, including duplicates. Filters on topic, dt and hour prune partitions."""
        options = (
            {}
            if file_names is None
            else {"pathGlobFilter": "{" + ",".join(file_names) + "}"}
        )
        return read_partitioned(
            self.spark, self.root, schemas.LAKE, "parquet", **options
        )

    def stored_bytes(self) -> int:
        """Return the total size of all partitions in bytes. Any append changes it."""
        return files.size(self.spark, f"{files.escape_glob(self.root)}/topic=*")

    def append(self, df: DataFrame) -> None:
        """Append lake rows, repartitioning to limit the number of files per partition. Evaluates `df` twice."""
        self.append_arranged(
            repartition_for_write(df, LAKE_PARTITION_COLUMNS, schemas.POSITION)
        )

    def append_arranged(
        self, df: DataFrame, order: Sequence[str] = schemas.POSITION
    ) -> None:
        """Append without a shuffle. Each task writes one file, sorted by `order`, per partition it has rows for."""
        append_by_hour(df, self.root, LAKE_PARTITION_COLUMNS, order, "parquet")


class WorkingLake(Lake):
    """A lake created by this run in the shared directory. Files are only ever deleted from this kind of lake."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, allocate_folder(spark, "lake"))

    def remove(self, df: DataFrame) -> None:
        """Delete the input files of a DataFrame returned by an earlier `read` of this lake."""
        lake_dir = f"/{self.root.rpartition('/')[2]}/"
        files.remove_own_files(
            self.spark, self.root, (uri for uri in df.inputFiles() if lake_dir in uri)
        )
