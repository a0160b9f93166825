"""Test the built-in corpus queries against the sample tables."""

from pathlib import Path

import duckdb
import pytest

from stallwatch.llm import queries
from tests.compare import assert_tables_equal
from tests.llm.test_mixing import compute_capped_targets


@pytest.fixture
def database(larger_sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(larger_sample_dir, name)}.parquet'"
        )
    return connection


@pytest.fixture
def ask(spark, larger_sample_dir, database):
    """Return a function that runs SQL on `result`, a query's output joined to the documents. The output must cover every document."""

    def run_sql(query, statement):
        database.register("found", query(spark, larger_sample_dir).toArrow())
        assert not database.sql(
            "FROM found FULL JOIN documents USING (doc_id) WHERE found.doc_id IS NULL"
        ).fetchall()
        return database.sql(
            f"WITH result AS (FROM found JOIN documents USING (doc_id)) {statement}"
        ).fetchall()

    return run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_classes, queries.JACCARD_CLASSES_SQL),
        (queries.quality_ledger, queries.QUALITY_LEDGER_SQL),
    ],
    ids=["jaccard_classes", "quality_ledger"],
)
def test_query_matches_reference_sql(
    spark, larger_sample_dir, database, query, statement
):
    assert_tables_equal(
        query(spark, larger_sample_dir), database.sql(statement).to_arrow_table()
    )


def test_resampling_retention_rates_reflect_labels(ask):
    statement = "SELECT (quality, toxic), avg(kept::INT) FROM result JOIN labels USING (doc_id) GROUP BY ALL"
    retention_rates = dict(ask(queries.quality_resampling, statement))
    assert retention_rates[1, 0] > 0.98
    assert retention_rates[0, 0] < 0.05
    assert retention_rates[1, 1] < 0.4


def test_shards_are_balanced_and_sizes_match_texts(ask):
    statement = (
        "SELECT sum(size), bool_and(size = strlen(text) + 1) FROM result GROUP BY shard"
    )
    shard_sizes, sizes_match = zip(*ask(queries.balanced_shards, statement))
    assert len(shard_sizes) == queries.SHARDS
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert all(sizes_match)


def test_token_counts_flag_long_documents(ask):
    statement = "SELECT bool_and(n_bytes = strlen(text) AND over_limit = (n_tokens > 1024)), bool_or(over_limit)"
    assert ask(queries.token_counts, f"{statement} FROM result") == [(True, True)]


def test_language_predictions_are_accurate_on_held_out_documents(ask):
    statement = "SELECT avg(held_out::INT), avg((lang = lang_pred)::INT) FILTER (held_out) FROM result"
    [(held_out_fraction, accuracy)] = ask(queries.language_predictions, statement)
    assert 0.28 < held_out_fraction < 0.39
    assert accuracy > 0.98


def test_source_mix_approximates_targets(ask):
    statement = "SELECT source, source_size, target, sum(taken) FROM result GROUP BY ALL ORDER BY source NULLS LAST"
    sources, sizes, targets, sampled_sizes = zip(*ask(queries.source_mix, statement))
    weights = dict(zip(sources, [3, 1, 2] * len(sources)))
    assert targets == pytest.approx(
        tuple(
            compute_capped_targets(dict(zip(sources, sizes)), weights, 1.5, 2).values()
        )
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_detects_verbatim_benchmark_items(ask):
    contains_item_sql = (
        "EXISTS (FROM benchmark WHERE contains(result.text, benchmark.text))"
    )
    counts = dict(
        ask(
            queries.benchmark_overlaps,
            f"SELECT (contaminated, {contains_item_sql}), count(*) FROM result GROUP BY 1",
        )
    )
    assert (False, True) not in counts
    assert counts.get((True, False), 0) < counts[True, True]
