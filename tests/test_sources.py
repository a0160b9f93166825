"""Test table storage, lake partitioning, log sources, the benchmark file and the shared workspace."""

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallwatch import schemas, workspace
from stallwatch.cli import main
from stallwatch.operators.frames import create_local_df
from stallwatch.sources import catalog, log
from stallwatch.sources.benchmarks import read_benchmarks, write_benchmarks
from stallwatch.sources.lake import append_by_hour, repartition_for_write
from stallwatch.sources.tables import AppendTable, KeyedTable, SnapshotTable
from stallwatch.tasks import Tasks
from tests.awkward import LOCATIONS
from tests.compare import assert_rows_equal
from tests.rows import messages, write_rows


def test_retried_batch_keeps_original_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(2))
    table.write(1, spark.range(2, 3))
    assert_rows_equal(table.write(1, spark.range(50, 60)), [(2,)])
    assert_rows_equal(table.read(before=1), [(0,), (1,)])
    with pytest.raises(ValueError, match="another stream checkpoint"):
        table.write(0, spark.range(1))


def test_upserts_survive_compaction_and_cleanup_skips_other_runs(spark, tmp_path):
    def open_keyed_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), "key bigint, batch int", ["key"])

    open_keyed_table().write(
        0, create_local_df(spark, [(None, 0), (0, 0)], "key bigint, batch int")
    )
    previous_run_dirs = set(tmp_path.iterdir())
    table = open_keyed_table()
    for batch_id in range(1, 34):
        table.write(
            batch_id,
            create_local_df(spark, [(batch_id % 3, batch_id)], "key bigint, batch int"),
        )
    assert_rows_equal(table.read(), [(None, 0), (1, 31), (2, 32), (0, 33)])
    assert_rows_equal(table.read(33, keys_of=spark.range(1).toDF("key")), [(0, 30)])
    table.discard_superseded()
    assert len(set(tmp_path.iterdir()) - previous_run_dirs) == 4
    assert all(path.exists() for path in previous_run_dirs)


def test_parts_are_compacted_despite_batch_id_gaps(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", ["id"])
    for batch_id in (3, 9, 15, 17):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows_equal(table.read(), [(3,), (9,), (15,), (17,)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_superseded_command_lists_only_replaced_versions_without_deleting(
    spark, tmp_path, capsys
):
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/mart")
    append_table = AppendTable(spark, f"{tmp_path}/state/ids", "id int")
    for batch_id in (3, 16, 17, 32):
        append_table.write(batch_id, spark.range(batch_id, batch_id + 1))
    for row_count in (1, 2):
        snapshot_table.replace(spark.range(row_count))
    (tmp_path / "mart/batches_0_2_unfinished").mkdir()

    main(["superseded", f"--root={tmp_path}/"])
    listed_dirs = capsys.readouterr().out.splitlines()
    expected_prefixes = [
        "mart/batches_0_0",
        "state/ids/batches_16_16",
        "state/ids/batches_17_17",
    ]
    assert [path.rpartition("_")[0] for path in listed_dirs] == [
        f"{tmp_path}/{prefix}" for prefix in expected_prefixes
    ]
    assert all(Path(path).exists() for path in listed_dirs)


def test_append_ignores_uncommitted_files_from_killed_writer(spark, tmp_path):
    def append_row(row_id: int, path: Path) -> None:
        append_by_hour(
            create_local_df(spark, [(row_id, 5)], "id int, hour int"),
            str(path),
            ["hour"],
            [],
            "parquet",
        )

    append_row(1, tmp_path / "_temporary/0/task_202501010000_0000_m_000000")
    append_row(2, tmp_path)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "hour=05")), [(2,)])


def test_repartition_for_write_splits_skewed_partition_across_tasks(spark):
    df = spark.range(200_000).selectExpr("id", "if(id < 1000, 4, 5) AS hour")
    rows_per_task = (
        repartition_for_write(df, ["hour"], ["id"])
        .groupBy("hour", F.spark_partition_id())
        .count()
        .collect()
    )
    small_counts, large_counts = (
        [count for hour, _, count in rows_per_task if hour == target_hour]
        for target_hour in (4, 5)
    )
    assert small_counts == [1000]
    assert sum(large_counts) == 199_000 and max(large_counts) < 100_000


def test_publish_table_does_not_drop_managed_table(spark, tmp_path):
    catalog.create_schema(spark, "other_team", str(tmp_path / "schema"))
    spark.range(2).write.saveAsTable("other_team.figures")
    spark.range(1).toDF("renamed").write.parquet(str(tmp_path / "new"))
    with pytest.raises(ValueError, match="managed"):
        catalog.publish_table(
            spark, "other_team.figures", str(tmp_path / "new"), "Figures."
        )
    assert_rows_equal(spark.table("other_team.figures"), [(0,), (1,)])


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(0, 4, 1, 4))
    with pytest.raises(PySparkException):
        table.replace(
            original_df.select(F.expr("if(id = 3, raise_error('stop'), id + 10) AS id"))
        )
    assert_rows_equal(table.read(), original_df.collect())
    table.replace(original_df.filter("id = 1"))
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), [(1,)])


def test_benchmarks_round_trip_through_csv(spark, tmp_path):
    locations = [*LOCATIONS, "a\r\nb", "c\rd", "\t", "null", "#1", '"', "end\\"]
    rows = [("car", location, Decimal("12.50")) for location in locations]
    write_benchmarks(
        create_local_df(spark, rows, schemas.BENCHMARK_PRICES), str(tmp_path / "out")
    )
    assert_rows_equal(read_benchmarks(spark, str(tmp_path / "out")), rows)


def test_read_benchmarks_rejects_duplicate_category_and_location(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "category,location,median_price\ncar,Quay,1\ncar,Quay,2\n"
    )
    with pytest.raises(ValueError, match="Quay"):
        read_benchmarks(spark, str(tmp_path))


def test_kafka_records_map_to_messages_and_back(spark):
    record = (
        b"k",
        b"\xc3\xa9",
        "t",
        2,
        2**40,
        datetime(1970, 1, 1, 0, 0, 1, tzinfo=timezone.utc),
    )
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = log.from_kafka_records(create_local_df(spark, [record], schema))
    assert_rows_equal(messages_df, [("t", 2, 2**40, 1000, "k", "é")])
    (output_record,) = log.to_kafka_records(
        messages_df.withColumn("error", F.lit("bad"))
    ).collect()
    assert output_record.asDict() == {
        "topic": "t",
        "key": "k",
        "value": "é",
        "headers": [("error", b"bad")],
    }


def test_kafka_source_reads_end_offsets_from_last_progress(spark):
    source = log.KafkaSource(spark, "broker.invalid:9092", ["t"])
    assert_rows_equal(source.extent(None), [])
    progress = {"sources": [{"latestOffset": {"t": {"0": 5, "1": 9}}}]}
    assert_rows_equal(source.extent(progress), [("t", 0, None, 5), ("t", 1, None, 9)])


def test_replay_log_read_count_is_independent_of_slice_count(
    spark, tmp_path, monkeypatch
):
    log_path = write_rows(
        tmp_path / "log", messages(["{}"] * 100)[::-1], schemas.MESSAGES
    )
    read_calls, original_rows = [], log.Replay._rows
    monkeypatch.setattr(
        log.Replay,
        "_rows",
        lambda source: read_calls.append(source.slices) or original_rows(source),
    )
    for slice_count in (2, 10):
        inbox_dir = tmp_path / f"inbox{slice_count}"
        for slice_number, _ in enumerate(
            log.Replay(
                spark, log_path, str(inbox_dir), slices=slice_count
            ).deliveries(),
            1,
        ):
            delivered_offsets = pq.read_table(inbox_dir)["kafka_offset"].to_pylist()
            assert sorted(delivered_offsets) == list(
                range(slice_number * 100 // slice_count)
            )
    assert read_calls.count(10) == read_calls.count(2)


def test_scratch_space_removes_only_data_materialized_in_scope(spark):
    def input_files_exist(df) -> bool:
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    outside_df = workspace.materialize(spark.range(3))
    with workspace.scratch_space(spark), Tasks(spark) as tasks:
        inside_df = tasks.submit(workspace.materialize, spark.range(3)).result()
        assert input_files_exist(inside_df)
    assert input_files_exist(outside_df) and not input_files_exist(inside_df)
    assert spark.conf.get("spark.checkpoint.dir") in outside_df.inputFiles()[0]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_tasks_wait_for_nested_submissions_and_propagate_errors(spark):
    with pytest.raises(ZeroDivisionError), Tasks(spark) as tasks:
        tasks.submit(lambda: tasks.submit(lambda: spark.range(5).count() / 0))
