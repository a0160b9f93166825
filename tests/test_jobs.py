"""Tests for batch jobs, covering reruns, mid-run failures and corrupt lake data."""

import json
import shutil
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallwatch import files, schemas
from stallwatch.cli import TOKEN_ENV_VAR, main
from stallwatch.jobs import lake_upkeep
from stallwatch.jobs.growing_warehouse import GrowingWarehouse
from stallwatch.jobs.live_reports import LiveReports
from stallwatch.plans import models, quality, reconciliation, staging
from stallwatch.plans.refresh import Refresh
from stallwatch.queries import sql
from stallwatch.queries import warehouse as warehouse_queries
from stallwatch.sources.benchmarks import write_benchmarks
from stallwatch.sources.dataset import (
    read_export,
    read_table,
    get_table_path,
    create_working_lake,
)
from stallwatch.sources.lake import Lake, WorkingLake
from stallwatch.sources.tables import SnapshotTable
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    connect,
    run_reference_query,
)
from tests.rows import (
    START,
    make_change_event,
    make_listing,
    messages,
    write_dataset,
    write_rows,
)
from tests.stages import collect_stage_metrics


@pytest.fixture
def lake(spark, awkward_dir, tmp_path) -> Lake:
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.append(read_table(spark, awkward_dir, "raw_lake"))
    return lake


@pytest.fixture
def benchmark_file(spark, awkward_dir, tmp_path) -> str:
    write_benchmarks(
        read_table(spark, awkward_dir, "benchmark_prices"), str(tmp_path / "benchmarks")
    )
    return str(tmp_path / "benchmarks")


def run(command: str, **options) -> None:
    main(
        [
            *command.split(),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_live_reports_query_tables_of_running_jobs(spark, benchmark_file, tmp_path):
    burst_listings = [make_listing(i, seller_id=7, second=i) for i in range(1, 12)]
    repost = make_listing(
        12,
        seller_id=8,
        title=burst_listings[0]["title"],
        description=burst_listings[0]["description"],
    )
    log_messages = messages(
        [
            *(make_change_event("c", listing) for listing in (*burst_listings, repost)),
            "not JSON",
        ]
    )
    log_messages += messages(
        [make_change_event("c", {"seller_id": 7, "name": "Agency", "phone": "1"})],
        schemas.SELLERS_TOPIC,
    )
    landing_dir = write_rows(tmp_path / "landing", log_messages, schemas.MESSAGES)
    lake_dir = tmp_path / "lake"
    job_dirs = {
        name: str(tmp_path / name)
        for name in ("detector_state", "archiver_state", "warehouse")
    }
    run(
        "detect",
        landing=landing_dir,
        risk_log=landing_dir,
        benchmarks=benchmark_file,
        state=job_dirs["detector_state"],
    )
    run("archive", landing=landing_dir, lake=lake_dir, state=job_dirs["archiver_state"])
    cycle_options = {name: job_dirs[name] for name in ("archiver_state", "warehouse")}
    run("cycle --incremental", landing=landing_dir, lake=lake_dir, **cycle_options)

    cli_flags = " ".join(
        f"--{name.replace('_', '-')}={path}" for name, path in job_dirs.items()
    )
    run(f"--output={tmp_path}/answer report {cli_flags} listing_risk", listing_id=12)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/answer").drop("latency_ms"),
        [(12, 0.6, ["near_duplicate"], "REVIEW")],
    )

    current_reports = LiveReports(spark, *job_dirs.values())
    assert_rows_equal(current_reports.listing_risk(99), [])
    assert_rows_equal(current_reports.risk_totals(), [(12, 1, 2, 0.0833)])
    assert_rows_equal(
        current_reports.risk_events("WATCH", count=1).select("feed_rank", "listing_id"),
        [(1, 11)],
    )
    assert_rows_equal(
        current_reports.review_queue().select("listing_id", "flags"),
        [(12, "near_duplicate")],
    )
    assert_rows_equal(
        current_reports.velocity_sellers().drop("last_alert"), [(7, 1, 2)]
    )
    assert_rows_equal(current_reports.alerts().drop("minute_start"), [(1, 0, 2, 0)])
    assert_rows_equal(
        current_reports.statuses().drop("minute_start"),
        [("OK", 9), ("WATCH", 2), ("REVIEW", 1)],
    )
    assert_rows_equal(
        current_reports.services().select("service", "lag", "errors"),
        [("detector", 0, 1), ("archiver", 0, 1)],
    )
    assert_rows_equal(
        current_reports.series().filter("metric = 'lag'").select("service"),
        [("detector",), ("archiver",)],
    )
    assert_rows_equal(
        current_reports.reconciliation().select("warehouse_events", "status"),
        [(13, "OK"), (1, "OK"), (12, "OK")],
    )
    assert_rows_equal(current_reports.headline().drop("latest_p95_ms"), [(2, 0)])

    as_of_reports = LiveReports(
        spark, *job_dirs.values(), as_of=START + timedelta(seconds=604)
    )
    assert_rows_equal(
        as_of_reports.seller_health(7).select("health_score", "live_listings_last_10m"),
        [(0.8, 7)],
    )
    assert_rows_equal(
        as_of_reports.funnel(days=1).select("category", "listings_created"),
        [("car", 12)],
    )
    assert_rows_equal(as_of_reports.alerts(), [])


def test_incremental_warehouse_matches_full_rebuild_after_late_rows_and_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def build_warehouse(df):
        return GrowingWarehouse(spark, str(tmp_path)).build(df, datetime(2025, 4, 1))

    lake_df = read_table(spark, awkward_dir, "raw_lake")
    build_warehouse(lake_df.filter("kafka_offset % 3 = 2"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(staging, "first_risk_records", lambda df: 1 / 0)
        build_warehouse(lake_df.filter("kafka_offset % 3 > 0"))
    # Null out the after images of already staged messages so that reprocessing them would fail the comparison.
    tables = build_warehouse(
        lake_df.withColumn(
            "after_json", F.expr("if(kafka_offset % 3 = 0, after_json, NULL)")
        )
    )
    assert tables.keys() == models.MODELS.keys()
    for name, table in tables.items():
        assert_tables_equal(table, run_reference_query(name, awkward_dir))


def test_incremental_build_updates_all_models_including_previously_failed(
    spark, sample_dir, tmp_path, monkeypatch
):
    warehouse = GrowingWarehouse(spark, str(tmp_path))
    as_of = datetime(2025, 4, 1)
    lake_df = read_table(spark, sample_dir, "raw_lake")
    warehouse.build(lake_df.filter("kafka_offset % 23 > 1"), as_of)
    with monkeypatch.context() as patch:
        patch.setattr(Refresh, "dim_seller", lambda *args: 1 / 0)
        partial_build = warehouse.try_build(
            lake_df.filter("kafka_offset % 23 > 0"), as_of
        )
    assert models.MODELS.keys() - partial_build.keys() == {
        "dim_seller",
        "mart_seller_health",
    }
    for name, table in warehouse.build(lake_df, as_of).items():
        assert_tables_equal(table, run_reference_query(name, sample_dir))


@pytest.fixture(scope="module")
def grown_dir(sample_dir, tmp_path_factory) -> str:
    """Write a dataset containing the sample lake plus the new messages from `lake_increment`."""
    query = "FROM raw_lake UNION ALL FROM lake_increment ANTI JOIN raw_lake USING (topic, kafka_partition, kafka_offset)"
    return write_dataset(
        tmp_path_factory.mktemp("grown"),
        {"raw_lake": connect(sample_dir).sql(query).fetchall()},
    )


def test_refresh_reports_diff_between_full_rebuilds(spark, sample_dir, grown_dir):
    failures = Counter(
        check["model"]
        for check in run_reference_query("dq_report", grown_dir).to_pylist()
        if check["status"] == "fail"
    )
    expected = []
    for name in models.MODELS:
        refreshed_query = (
            sql.build_statement(name)
            .replace("2025-04-01", "2025-04-05")
            .replace("2025-03-25", "2025-03-29")
        )
        before = Counter(map(repr, run_reference_query(name, sample_dir).to_pylist()))
        after = Counter(
            map(
                repr,
                connect(grown_dir).sql(refreshed_query).to_arrow_table().to_pylist(),
            )
        )
        counts = (
            rows.total() for rows in (before, after, after - before, before - after)
        )
        expected.append((name, *counts, failures[name]))
    assert_rows_equal(warehouse_queries.warehouse_refresh(spark, sample_dir), expected)
    assert_tables_equal(
        spark.table("analytics.mart_seller_health"),
        run_reference_query("mart_seller_health", grown_dir),
    )


def test_validation_reports_invalid_row_ids(spark, awkward_dir):
    orphans_query = "SELECT interaction_id FROM listing_interactions ANTI JOIN listings USING (listing_id)"
    expected = connect(awkward_dir).sql(orphans_query).fetchall()
    violations_df = quality.find_export_violations(
        read_export(spark, awkward_dir)
    ).filter("column_name = 'listing_id'")
    assert expected
    assert_rows_equal(violations_df.select("row_id"), expected)


def test_staging_model_prunes_partitions_and_columns(lake):
    plan = staging.stg_interactions(lake.read())._jdf.queryExecution().sparkPlan()
    scan = plan.collectLeaves().head()
    assert schemas.INTERACTIONS_TOPIC in scan.partitionFilters().toString()
    assert "key_json" not in scan.requiredSchema().toString()
    assert plan.toString().count("from_json") == 1


def test_lake_files_hold_each_message_once_after_compaction_retry_and_append(
    spark, awkward_dir, monkeypatch
):
    raw_df = read_table(spark, awkward_dir, "raw_lake")
    lake = WorkingLake(spark)
    original_remove = files.remove_own_files
    changes_df, risk_df = (
        raw_df.filter(f"topic {operator} 'risk.events'") for operator in ("!=", "=")
    )
    lake.append(changes_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "remove_own_files",
            lambda *args: (original_remove(*args[:2], list(args[2])[::2]), 1 / 0),
        )
        lake_upkeep.compact(lake)
    assert_rows_equal(lake.read().distinct(), changes_df.distinct().collect())
    lake_upkeep.compact(lake)
    lake.append(risk_df.distinct())
    assert_rows_equal(
        spark.read.parquet(lake.root).select(*raw_df.columns),
        raw_df.distinct().collect(),
    )
    assert lake_upkeep.compact(lake).filter("copies_removed != 0").isEmpty()


def test_compaction_keeps_original_files_on_message_loss(
    spark, awkward_dir, monkeypatch
):
    lake = create_working_lake(spark, awkward_dir)
    original_append = Lake.append
    original_files = set(lake.read().inputFiles())
    monkeypatch.setattr(
        Lake,
        "append",
        lambda target, df: original_append(target, df.filter("kafka_offset % 50 != 0")),
    )
    with pytest.raises(lake_upkeep.MessageLossError):
        lake_upkeep.compact(lake)
    assert original_files <= set(lake.read().inputFiles())


def test_compact_into_copies_requested_dates_and_leaves_source_unchanged(
    spark, lake, tmp_path
):
    original_files = lake.read().inputFiles()
    target_lake = Lake(spark, str(tmp_path / "copy"))
    run("compact", lake=lake.root, into=target_lake.root, since=date(2025, 3, 25))
    assert_rows_equal(
        target_lake.read(),
        lake.read().filter("dt >= '2025-03-25'").distinct().collect(),
    )
    assert lake.read().inputFiles() == original_files


def test_compact_into_fails_on_concurrent_archiver_write(
    spark, lake, tmp_path, monkeypatch
):
    original_append = Lake.append
    monkeypatch.setattr(
        Lake,
        "append",
        lambda target, df: (
            original_append(target, df),
            original_append(lake, df.limit(1)),
        ),
    )
    with pytest.raises(lake_upkeep.MessageLossError):
        lake_upkeep.compact_into(lake, Lake(spark, str(tmp_path / "copy")))


def test_cdc_events_take_precedence_over_bootstrapped_export(spark, awkward_dir, lake):
    def collect_dim_listing() -> dict:
        return {
            row.listing_id: row
            for row in models.build_model_plan(
                "dim_listing", lake.read(), datetime(2025, 4, 1)
            ).collect()
        }

    cdc_listings = collect_dim_listing()
    run("bootstrap", export=awkward_dir, exported_at="2025-03-01", lake=lake.root)
    merged_listings = collect_dim_listing()
    exported_ids = {
        row.listing_id for row in read_table(spark, awkward_dir, "listings").collect()
    }
    assert merged_listings.keys() == cdc_listings.keys() | exported_ids
    assert all(
        merged_listings[listing_id] == row for listing_id, row in cdc_listings.items()
    )


def test_bootstrap_writes_export_to_partitions_without_buffering(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    export = read_export(spark, awkward_dir)
    stages = collect_stage_metrics(
        spark, lambda: lake_upkeep.bootstrap(lake, export, datetime(2025, 3, 1, 5))
    )
    assert {stage.peakExecutionMemory() for stage in stages} == {0}

    counts_by_topic = {
        f"mkt.public.{name}": df.count() for name, df in export._asdict().items()
    }
    assert_rows_equal(
        lake.read().groupBy("topic").count(), list(counts_by_topic.items())
    )
    partition_dirs = {path.parent for path in tmp_path.rglob("*.parquet")}
    assert partition_dirs == {
        tmp_path / f"topic={topic}/dt=2025-03-01/hour=05" for topic in counts_by_topic
    }


def test_cloud_delivery_ingestion_is_idempotent(
    awkward_dir, benchmark_file, tmp_path, monkeypatch
):
    # Dummy token used only in tests.
    monkeypatch.setenv(TOKEN_ENV_VAR, "demo-token")
    deliveries_path = get_table_path(awkward_dir, "cloud_deliveries")
    store_dir = tmp_path / "store"
    for input_path in (
        pq.ParquetDataset(deliveries_path).files[0],
        deliveries_path,
        deliveries_path,
    ):
        run("cloud", deliveries=input_path, benchmarks=benchmark_file, store=store_dir)
    raw_files = [
        pq.ParquetFile(file)
        for file in store_dir.glob("raw/listings/dt=*/hour=??/*.parquet")
    ]
    assert sum(file.metadata.num_rows for file in raw_files) == len(
        run_reference_query("cloud_changes", awkward_dir)
    )
    assert len({tuple(file.schema_arrow.types) for file in raw_files}) == 1
    lines = [
        line
        for file in store_dir.glob("risk/dt=*/hour=??/*.json")
        for line in file.read_text().splitlines()
    ]
    expected = run_reference_query("cloud_price_alerts", awkward_dir)[
        "request_id"
    ].to_pylist()
    assert sorted(json.loads(line)["request_id"] for line in lines) == sorted(expected)


def test_backfill_overwrites_previous_snapshot(
    spark, awkward_dir, benchmark_file, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path / "scores"))
    table.replace(spark.range(3))
    run("backfill", export=awkward_dir, benchmarks=benchmark_file, table=table.path)
    assert_tables_equal(
        table.read(), run_reference_query("detect_backfill", awkward_dir)
    )
