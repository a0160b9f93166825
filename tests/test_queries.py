"""Test every query against its reference SQL, on sample data and on edge-case data with hot keys."""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from functools import cache

import pytest
from pyspark.sql import DataFrame

from stallwatch import rules
from stallwatch.cli import QUERIES
from stallwatch.functions.times import to_epoch_ms
from stallwatch.queries import sql
from stallwatch.workspace import materialize
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    connect,
    run_reference_query,
)
from tests.rows import write_dataset

# Queries only partly covered by reference SQL, mapped to (statement name, columns it omits, JSON columns).
PARTIAL_REFERENCE_QUERIES = {
    "dead_letters": ("poison_messages", ["error"], []),
    "decode_envelopes": ("uniform_changes", [], ["row_json"]),
    "archive_stream": ("archived_messages", [], ["before_json", "after_json"]),
    "cloud_raw_rows": ("cloud_changes", [], ["before_json", "after_json"]),
    "lake_compaction": ("lake_copies", ["files_after"], []),
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def run(
    request, spark, strained_spark, awkward_dir, data_dir
) -> Iterator[Callable[[str], DataFrame]]:
    """Run a query by name. Small queries leave most cores idle, so the selected tests' queries start in parallel."""
    session = strained_spark if data_dir == awkward_dir else spark
    test_params = [
        test.callspec.params
        for test in request.session.items
        if "run" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_query(name: str) -> Future:
            return pool.submit(lambda: materialize(QUERIES[name](session, data_dir)))

        for name in (params["name"] for params in test_params if "name" in params):
            submit_query(name)
        yield lambda name: submit_query(name).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name in sql.names() or name in PARTIAL_REFERENCE_QUERIES
    ],
)
def test_query_matches_reference_sql(run, data_dir, name):
    reference_name, ignored_columns, json_columns = PARTIAL_REFERENCE_QUERIES.get(
        name, (name, [], [])
    )
    assert_tables_equal(
        run(name).drop(*ignored_columns),
        run_reference_query(reference_name, data_dir),
        json_columns,
    )


@pytest.mark.parametrize(
    "job",
    [
        "detect_stream",
        "archive_stream",
        "batch_cycle",
        "cloud_ingest",
        "detect_backfill",
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert_rows_equal(QUERIES[job](spark, write_dataset(tmp_path, {})), [])


def test_missing_lake_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        QUERIES["mart_seller_health"](spark, str(tmp_path))


def assert_close_to_exact_similarity(flagged_by_position: dict, data_dir: str) -> None:
    rows = run_reference_query("best_text_similarity", data_dir).to_pylist()
    results = [
        (
            row["best"],
            flagged_by_position.pop((row["kafka_partition"], row["kafka_offset"])),
        )
        for row in rows
    ]
    assert not any(flagged_by_position.values())
    assert not any(
        flagged
        for similarity, flagged in results
        if similarity is None or similarity < 0.35
    )
    assert all(
        flagged
        for similarity, flagged in results
        if similarity is not None and similarity >= 0.8
    )
    assert any(flagged for _, flagged in results)


def test_detector_flags_and_risk_scores_match_reference(run, data_dir):
    records_df = run("detect_stream")
    exact_flags_df = records_df.selectExpr(
        *records_df.columns[:6], "array_remove(flags, 'near_duplicate') AS flags"
    )
    assert_tables_equal(
        exact_flags_df, run_reference_query("exact_stream_flags", data_dir)
    )

    rows = records_df.collect()
    scores_by_flags = {
        tuple(row["flag_set"]): row
        for row in run_reference_query("flag_set_scores", data_dir).to_pylist()
    }
    for row in rows:
        expected = scores_by_flags[tuple(sorted(row.flags))]
        assert (row.risk_score, row.status) == (
            expected["risk_score"],
            expected["status"],
        )
        assert row.flags == sorted(row.flags, key=rules.FLAGS.index)
        assert row.latency_ms > 0
    assert_close_to_exact_similarity(
        {row[:2]: "near_duplicate" in row.flags for row in rows}, data_dir
    )


def test_near_duplicate_detection_approximates_exact_similarity(
    spark, larger_sample_dir
):
    rows = QUERIES["near_duplicate_events"](spark, larger_sample_dir).collect()
    assert_close_to_exact_similarity(
        {row[:2]: row.is_near_duplicate for row in rows}, larger_sample_dir
    )


def test_incremental_dimension_matches_full_rebuild_from_lake_and_backlog(
    run, data_dir
):
    conn = connect(data_dir)
    conn.execute(f"CREATE TABLE poison AS {sql.build_statement('poison_messages')}")
    conn.execute(f"CREATE TABLE archived AS {sql.build_statement('archived_messages')}")
    using_clause = "USING (topic, kafka_partition, kafka_offset)"
    backlog_sql = f"FROM archived ANTI JOIN poison {using_clause} ANTI JOIN raw_lake {using_clause}"
    conn.execute(
        f"CREATE TABLE caught_up AS FROM raw_lake UNION ALL BY NAME {backlog_sql}"
    )
    conn.execute("CREATE OR REPLACE VIEW raw_lake AS FROM caught_up")
    expected = conn.sql(sql.build_statement("dim_listing")).to_arrow_table()
    assert_tables_equal(run("dim_listing_incremental"), expected)


def test_batch_cycle_reconciles_at_latest_cutoffs(run, data_dir):
    expected = connect(data_dir).sql(
        f"""SELECT topic, kafka_events, s3_events, s3_duplicates, s3_events, pending_events, missing_events, status
        FROM ({sql.build_statement("recon_history")}) QUALIFY taken_at = max(taken_at) OVER ()"""
    )
    assert_rows_equal(run("batch_cycle").drop("run_at"), expected.fetchall())


def test_snapshot_rows_deserialize_to_exported_rows(run, data_dir):
    def parse_row_image(row_json: str) -> dict:
        row_image = json.loads(row_json, parse_float=Decimal)
        timestamps = {
            name: value for name, value in row_image.items() if name.endswith("_at")
        }
        return row_image | {
            name: datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%fZ")
            for name, value in timestamps.items()
        }

    expected = [
        (
            f"mkt.public.{table_name}",
            row[key_column],
            "r",
            1740787200000,
            f'{{"{key_column}":{row[key_column]}}}',
            row,
        )
        for table_name in ("sellers", "listings", "listing_interactions")
        for row in connect(data_dir).table(table_name).to_arrow_table().to_pylist()
        for key_column in [next(iter(row))]
    ]
    rows = run("snapshot_bootstrap").collect()
    assert_rows_equal(
        [(*row[:-1], parse_row_image(row.after_json)) for row in rows], expected
    )


def test_risk_messages_deserialize_to_stored_events(run, data_dir):
    expected = []
    for event in connect(data_dir).table("risk_events").to_arrow_table().to_pylist():
        event["event_ts_ms"] = to_epoch_ms(event.pop("event_ts"))
        event["processed_ts_ms"] = to_epoch_ms(event.pop("processed_at"))
        expected.append(
            (event.pop("risk_event_id"), "risk.events", str(event["listing_id"]), event)
        )
    rows = run("risk_messages_out").collect()
    assert_rows_equal(
        [
            (*row[:-1], json.loads(row.message_value, parse_float=Decimal))
            for row in rows
        ],
        expected,
    )
