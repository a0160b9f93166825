"""Tests for streaming jobs under failures, restarts, redeliveries and late-arriving data."""

import json
import statistics
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from stallwatch import rules, schemas
from stallwatch.jobs.cloud import CloudConsumer
from stallwatch.operators.frames import create_local_df
from stallwatch.operators.offsets import build_offset_bitmaps
from stallwatch.plans import reconciliation
from stallwatch.plans.changes import with_archive_columns, with_arrival_hour
from stallwatch.queries import detection, warehouse
from stallwatch.sources.dataset import read_table, get_table_path, create_working_lake
from stallwatch.sources.lake import Lake
from stallwatch.sources.log import OFFSET_RANGE_SCHEMA, FileSource, Replay
from stallwatch.streaming import dashboards, signals
from stallwatch.streaming.archiver import Archiver
from stallwatch.streaming.detector import Detector
from stallwatch.streaming.dimensions import ListingDimension
from stallwatch.streaming.job import Batch, StreamJob
from stallwatch.streaming.progress import ConsumerProgress
from stallwatch.streaming.risk_tables import LatestRisk, RiskLoader
from stallwatch.tasks import Tasks
from stallwatch.trust import repeats
from stallwatch.workspace import materialize
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    connect,
    run_reference_query,
)
from tests.rows import START_MS, make_change_event, make_listing, messages, write_rows
from tests.stages import collect_stage_metrics


def fail_before_commit(job: StreamJob, batch_id: int) -> None:
    """Run a job and inject a failure after the given batch is processed but before it is committed."""
    original_process = job.process

    def process_then_fail(batch_df, batch) -> None:
        original_process(batch_df, batch)
        if batch.id == batch_id:
            raise RuntimeError("stopped by the test")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.drain()


def test_detector_output_is_unchanged_after_mid_batch_failure(
    spark, awkward_dir, tmp_path
):
    def create_detector(**kwargs) -> Detector:
        source = Replay(
            spark,
            get_table_path(awkward_dir, "topic_messages"),
            str(tmp_path / "inbox"),
            slices=3,
        )
        return Detector(
            source,
            str(tmp_path / "state"),
            read_table(spark, awkward_dir, "benchmark_prices"),
            **kwargs,
        )

    def fail_publish_on_second_batch(batch_id, batch_df) -> None:
        if batch_id == 1:
            raise ConnectionError("stopped by the test")
        failing_detector.tables.outbox.write(batch_id, batch_df)

    failing_detector = create_detector(publish=fail_publish_on_second_batch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_detector.drain()
    rows_before_restart = failing_detector.tables.risk.read().collect()
    tables = create_detector().drain().tables

    risk_df = tables.risk.read()
    single_batch_df = detection.detect_stream(spark, awkward_dir).drop("latency_ms")
    risk_rows = sorted(risk_df.collect(), key=lambda row: (row.kafka_ts_ms, *row[:2]))
    assert_rows_equal(
        risk_df.select(*single_batch_df.columns), single_batch_df.collect()
    )
    assert all(row in risk_rows for row in rows_before_restart)
    assert_rows_equal(
        tables.latest_risk.read(), {row.listing_id: row for row in risk_rows}.values()
    )
    assert_tables_equal(
        tables.dead_letters.read().drop("error"),
        run_reference_query("poison_messages", awkward_dir),
    )

    fields = (
        "source_partition",
        "source_offset",
        "op",
        "flags",
        "risk_score",
        "latency_ms",
    )
    outbox_rows = tables.outbox.read().collect()
    published = [
        (row.message_key, *map(json.loads(row.message_value).get, fields))
        for row in outbox_rows
    ]
    assert_rows_equal(
        published,
        [(str(row.listing_id), *(row[name] for name in fields)) for row in risk_rows],
    )

    metrics = tables.progress.metrics.read().orderBy("ts").collect()
    assert sum(row.errors for row in metrics) == tables.dead_letters.read().count()
    assert sum(row.events for row in metrics) == len(
        run_reference_query("uniform_changes", awkward_dir)
    )
    assert metrics[0].lag > 0 and metrics[-1].lag == 0


def test_archiver_loses_no_data_and_commits_offsets_only_after_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))

    def create_archiver() -> Archiver:
        source = Replay(
            spark,
            get_table_path(awkward_dir, "topic_messages"),
            str(tmp_path / "inbox"),
            slices=2,
        )
        return Archiver(source, str(tmp_path / "state"), lake)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(lake, "append_arranged", lambda df: 1 / 0)
        create_archiver().drain()
    assert create_archiver().progress.offsets.read().isEmpty()
    fail_before_commit(create_archiver(), 0)
    archiver = create_archiver().drain()

    expected = run_reference_query("archived_messages", awkward_dir)
    assert_tables_equal(lake.read().distinct(), expected, ["before_json", "after_json"])
    assert (tmp_path / "lake/topic=mkt.public.listings/dt=2025-04-02/hour=09").is_dir()
    assert "gateway down" in {
        row.message_value for row in archiver.dead_letters.read().collect()
    }
    end_offsets_sql = "SELECT topic, kafka_partition, max(kafka_offset) + 1 FROM topic_messages GROUP BY ALL"
    committed_df = archiver.progress.offsets.read().select(
        *schemas.LOG_PARTITION, "committed_offset"
    )
    assert_rows_equal(
        committed_df, connect(awkward_dir).sql(end_offsets_sql).fetchall()
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (dashboards.SellerDeletes, "topic_messages", "seller_deletes"),
        (dashboards.AlertsPerMinute, "risk_events", "alerts_per_minute"),
        (dashboards.DetectorMetrics, "topic_messages", "detector_metrics"),
        (dashboards.TrustMetrics, "raw_lake", "mart_trust_metrics"),
        (dashboards.Funnel, "listing_interactions", "stream_funnel"),
        (LatestRisk, "raw_lake", "latest_risk_upsert"),
    ],
)
def test_streaming_aggregates_are_idempotent_on_batch_replay(
    spark, awkward_dir, tmp_path, job, table, statement
):
    rows = connect(awkward_dir).table(table).fetchall()
    schema = schemas.TABLES[table]
    lookup_dfs = (
        [read_table(spark, awkward_dir, "listings")] if job is dashboards.Funnel else []
    )

    def create_job() -> StreamJob:
        return job(
            FileSource(spark, str(tmp_path / "landing"), schema),
            str(tmp_path / "state"),
            *lookup_dfs,
        )

    write_rows(tmp_path / "landing", rows[0::3], schema)
    create_job().drain()
    write_rows(tmp_path / "landing", rows[1::3], schema)
    fail_before_commit(create_job(), 1)
    write_rows(tmp_path / "landing", rows[2::3], schema)
    assert_tables_equal(
        create_job().drain().read(), run_reference_query(statement, awkward_dir)
    )


def test_risk_loader_resumes_without_duplicates_or_data_loss(
    spark, awkward_dir, tmp_path
):
    def create_loader() -> RiskLoader:
        source = Replay(
            spark,
            get_table_path(awkward_dir, "raw_lake"),
            str(tmp_path / "inbox"),
            schemas.LAKE,
            slices=2,
        )
        return RiskLoader(
            source,
            str(tmp_path / "state"),
            read_table(spark, awkward_dir, "risk_events"),
        )

    fail_before_commit(create_loader(), 0)
    assert_tables_equal(
        create_loader().drain().table.read(),
        run_reference_query("risk_insert_if_absent", awkward_dir),
    )


def test_cloud_deliveries_are_stored_exactly_once_after_restart(
    spark, awkward_dir, tmp_path
):
    rows = connect(awkward_dir).table("cloud_deliveries").fetchall()
    schema = schemas.CLOUD_DELIVERIES

    def create_consumer(new_rows: list) -> CloudConsumer:
        source = FileSource(
            spark, write_rows(tmp_path / "landing", new_rows, schema), schema
        )
        benchmarks_df = read_table(spark, awkward_dir, "benchmark_prices")
        # Dummy token used only in tests.
        return CloudConsumer(
            source, str(tmp_path / "store"), benchmarks_df, "demo-token"
        )

    fail_before_commit(create_consumer(rows[0::2]), 0)
    consumer = create_consumer(rows[1::2]).drain()
    assert_tables_equal(
        consumer.receipts.read(), run_reference_query("cloud_ingest", awkward_dir)
    )
    assert_tables_equal(
        consumer.store.raw.read(),
        run_reference_query("cloud_changes", awkward_dir),
        ["before_json", "after_json"],
    )


def test_duplicate_with_lower_offset_reassigns_event_hour(spark, tmp_path):
    for partition, offset, hour in [(0, 9, 1), (1, 2, 5)]:
        payload = json.dumps(
            {"source_partition": 0, "source_offset": 1, "event_ts_ms": hour * 3_600_000}
        )
        row = (
            schemas.RISK_TOPIC,
            partition,
            offset,
            START_MS,
            None,
            None,
            None,
            None,
            payload,
        )
        source = FileSource(
            spark, write_rows(tmp_path / "landing", [row], schemas.LAKE), schemas.LAKE
        )
        metrics_df = (
            dashboards.TrustMetrics(source, str(tmp_path / "state")).drain().read()
        )
        assert_rows_equal(
            metrics_df.select("metric_hour", "listings_scored"),
            [(datetime(1970, 1, 1, hour), 1)],
        )


def test_signal_monitor_ignores_redeliveries_and_scores_late_messages(spark, tmp_path):
    original = make_listing(1)
    repost = make_listing(
        2, title=original["title"], description=original["description"]
    )
    late_msg, create_msg, delete_msg, snapshot_msg = messages(
        [
            make_change_event("c", repost),
            make_change_event("c", original),
            make_change_event("d", None, original),
            make_change_event("r", original),
        ]
    )
    source = FileSource(
        spark,
        write_rows(
            tmp_path / "landing",
            [create_msg, delete_msg, snapshot_msg],
            schemas.MESSAGES,
        ),
    )
    signal = signals.DuplicateText(spark, str(tmp_path / "index"))
    monitor = signals.SignalMonitor(source, str(tmp_path / "state"), signal)
    query = monitor.start("0 seconds")
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "landing", [create_msg, late_msg], schemas.MESSAGES)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        monitor.findings.read().drop("kafka_partition"),
        [(1, 1, False), (3, 1, False), (0, 2, True)],
    )


def create_file_source_detector(spark, base_dir) -> Detector:
    """Create a detector with no benchmarks that reads `landing` and stores `state` under `base_dir`."""
    benchmarks_df = create_local_df(spark, [], schemas.BENCHMARK_PRICES)
    return Detector(
        FileSource(spark, f"{base_dir}/landing"), f"{base_dir}/state", benchmarks_df
    )


@pytest.mark.parametrize("batch_bytes", [1, 2**27])
def test_file_backlog_is_read_in_log_order_regardless_of_batch_size(
    spark, configure, tmp_path, batch_bytes
):
    configure({"spark.stallwatch.batchBytesPerCore": batch_bytes})
    listing_events = [
        make_change_event("c", make_listing(i), ts_ms=START_MS - i**3) for i in range(8)
    ]
    seller_events = [
        make_change_event("c", {"seller_id": seller_id, "phone": "1"})
        for seller_id in (1, 1, 2)
    ]
    write_rows(tmp_path / "landing", messages(listing_events), schemas.MESSAGES)
    write_rows(
        tmp_path / "landing",
        messages(seller_events, schemas.SELLERS_TOPIC),
        schemas.MESSAGES,
    )
    tables = create_file_source_detector(spark, tmp_path).drain().tables
    assert_rows_equal(
        tables.risk.read().select("listing_id", "flags"),
        [(n, ["shared_phone"] * (n >= 2)) for n in range(8)],
    )


def test_batch_reports_exact_latency_percentiles(spark, tmp_path):
    latencies = [i**3 for i in range(12)]
    progress = create_file_source_detector(spark, tmp_path).tables.progress
    metrics_df = create_local_df(
        spark,
        [(1, 0, latency) for latency in latencies],
        "events int, errors int, latency_ms bigint",
    )
    progress.report(
        metrics_df.drop("latency_ms"),
        progress.offsets.read(),
        Batch(0, None),
        metrics_df,
    )
    expected = statistics.median(latencies), statistics.quantiles(latencies, n=20)[18]
    assert progress.readings().select(
        "latency_p50_ms", "latency_p95_ms"
    ).first() == pytest.approx(expected)


def test_consumer_low_offset_tracks_log_retention(spark, tmp_path):
    progress = ConsumerProgress(
        spark, str(tmp_path), "detector", schemas.DETECTOR_GROUP
    )
    with Tasks(spark) as tasks:
        for batch_id, (log_start_offset, expected_low) in enumerate(
            [(0, 0), (8, 8), (None, 8)]
        ):
            processed_df = create_local_df(
                spark,
                [("t", 0, 10 + batch_id)],
                "topic string, kafka_partition int, kafka_offset bigint",
            )
            offset_range_df = create_local_df(
                spark, [("t", 0, log_start_offset, 20)], OFFSET_RANGE_SCHEMA
            )
            offsets_df = progress.commit(
                processed_df, offset_range_df, Batch(batch_id, tasks)
            )
            assert_rows_equal(
                offsets_df.select("low_offset", "committed_offset", "high_offset"),
                [(expected_low, 11 + batch_id, 20)],
            )


def test_idle_detector_emits_heartbeats(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    detector = create_file_source_detector(spark, tmp_path)
    deadline = time.monotonic() + 90
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(detector.keep_running, "1 second", heartbeat_seconds=0.5)
        while (
            detector.tables.progress.readings().count() < 2
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.3)
        for query in spark.streams.active:
            query.stop()
    future.result()
    heartbeats = detector.tables.progress.readings().drop("ts").collect()
    assert len(heartbeats) >= 2 and set(heartbeats) == {
        ("detector", 0, 0, 0, None, None, 0)
    }


def test_detector_scores_after_state_recovery_match_uninterrupted_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    messages_df = read_table(spark, sample_dir, "topic_messages")
    lake = Lake(spark, str(tmp_path / "lake"))
    archived_df = messages_df.filter(
        messages_df.kafka_ts_ms
        <= messages_df.approxQuantile("kafka_ts_ms", [0.6], 0)[0]
    )
    lake.append(
        with_archive_columns(with_arrival_hour(archived_df)).select(
            *lake.read().columns
        )
    )
    messages_df.write.parquet(f"{tmp_path}/landing")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(signals.SharedPhone, "remember", lambda *args: 1 / 0)
        create_file_source_detector(spark, tmp_path).recover(lake)
    with pytest.raises(RuntimeError, match="half built"):
        create_file_source_detector(spark, tmp_path).drain()
    monkeypatch.setattr(lake, "read", lambda: 1 / 0)
    recovered_df = (
        create_file_source_detector(spark, tmp_path)
        .recover(lake)
        .recover(lake)
        .drain()
        .tables.risk.read()
    )

    messages_df.write.parquet(f"{tmp_path}/whole/landing")
    baseline_df = (
        create_file_source_detector(spark, tmp_path / "whole")
        .drain()
        .tables.risk.read()
        .drop("latency_ms", "processed_at")
    )
    expected = baseline_df.filter(
        baseline_df.kafka_ts_ms > archived_df.agg({"kafka_ts_ms": "max"}).first()[0]
    ).collect()
    assert any(row.flags for row in expected)
    assert_rows_equal(recovered_df.select(*baseline_df.columns), expected)


def test_listing_dimension_resumes_without_double_counting_changes(
    spark, awkward_dir, tmp_path
):
    def create_dimension_job() -> ListingDimension:
        source = Replay(
            spark,
            get_table_path(awkward_dir, "topic_messages"),
            str(tmp_path / "inbox"),
            slices=2,
        )
        return ListingDimension(
            source, str(tmp_path / "state"), read_table(spark, awkward_dir, "raw_lake")
        )

    fail_before_commit(create_dimension_job(), 0)
    assert_rows_equal(
        create_dimension_job().drain().read(),
        warehouse.dim_listing_incremental(spark, awkward_dir).collect(),
    )


def test_archiver_catch_up_resumes_after_failure(spark, awkward_dir, tmp_path):
    lake = create_working_lake(spark, awkward_dir)
    snapshots_df = read_table(spark, awkward_dir, "offset_snapshots")
    initial_bitmaps_df = build_offset_bitmaps(
        read_table(spark, awkward_dir, "raw_lake")
    )

    def create_archiver() -> Archiver:
        source = Replay(
            spark,
            get_table_path(awkward_dir, "topic_messages"),
            str(tmp_path / "inbox"),
            slices=2,
        )
        return Archiver(source, str(tmp_path / "state"), lake, snapshots_df)

    fail_before_commit(create_archiver(), 0)
    create_archiver().drain()
    assert_tables_equal(
        reconciliation.compute_lake_coverage(initial_bitmaps_df, lake.read()),
        run_reference_query("lake_catch_up", awkward_dir),
    )


def test_dissimilar_texts_are_pruned_before_comparison(spark):
    # Synthetic texts that are all dissimilar, except the last, which is the first plus one extra word.
    num_texts = 2000
    matcher = repeats.build_text_matcher()
    words_expr = f"transform(sequence(1, if(id = {num_texts}, 21, 20)), word -> concat('w', id % {num_texts}, 'x', word))"
    listings_df = spark.range(num_texts + 1).selectExpr(
        *(
            "0L AS batch",
            "id AS kafka_ts_ms",
            "0 AS kafka_partition",
            "id AS kafka_offset",
            "id AS listing_id",
        ),
        *(
            "'car' AS category",
            "'' AS title",
            f"array_join({words_expr}, ' ') AS description",
        ),
    )
    occurrences_df = materialize(matcher.sightings(listings_df))
    first_occurrences_df = repeats.get_first_occurrences(
        occurrences_df, occurrences_df.limit(0)
    )
    near_duplicates = []

    def collect_near_duplicates() -> None:
        near_duplicates.extend(
            matcher.nearest(occurrences_df, first_occurrences_df)
            .dropna()
            .select("listing_id", "min_distance")
            .collect()
        )

    shuffle_records = sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, collect_near_duplicates)
    )
    assert near_duplicates == [(num_texts, 1)]
    assert shuffle_records < 1.5 * rules.SIGNATURE_BANDS * num_texts
