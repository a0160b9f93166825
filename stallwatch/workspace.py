"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from stallwatch import files
from stallwatch.session import get_setting

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="stallwatch-"))
    return sc.getCheckpointDir()


def allocate_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job with no explicit output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate their lineage by writing them to the shared folder as a Parquet table.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer its actual size. A checkpoint keeps
    the size estimate of its source plan, which grows across iterative joins until query planning stalls.
    """
    spark = rows.sparkSession
    path = allocate_folder(spark, "step")
    _scratch_folders.get([]).append(path)
    rows.write.option("maxRecordsPerFile", get_setting(spark, "stepFileRows")).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete what `materialize` wrote within the block, so that long-running jobs don't accumulate files."""
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            files.remove_own_folder(spark, folder)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate results."""
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(materialize, compute())
