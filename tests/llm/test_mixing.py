from random import Random

import pytest
from pyspark.sql import functions as F

from stallwatch.llm.mixing import plan_mix, water_fill
from stallwatch.llm.words import word_count
from stallwatch.operators.frames import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

WEIGHT_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by repeatedly capping sources at `max_epochs` and redistributing the excess."""
    targets, remaining = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    while remaining > 1e-9 and (
        uncapped := [
            s for s in sizes if weights[s] and targets[s] < max_epochs * sizes[s]
        ]
    ):
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        for source, share in shares.items():
            allocated = min(share, max_epochs * sizes[source] - targets[source])
            targets[source], remaining = (
                targets[source] + allocated,
                remaining - allocated,
            )
    return targets


@pytest.mark.parametrize("budget", [0, 0.5, 1.9, 3])
def test_water_filling_matches_iterative_redistribution(spark, budget):
    rng = Random(1)
    sizes = {
        source: rng.choice([0, 1, 10, 100, 1000]) * rng.randint(1, 9)
        for source in range(40)
    }
    weights = {source: rng.randint(0, 5) for source in sizes}
    sources_df = create_local_df(
        spark,
        [(s, sizes[s], weights[s]) for s in sizes],
        "source int, source_size long, weight int",
    )
    targets = dict(
        water_fill(sources_df, budget, 2).select("source", "target").collect()
    )
    assert targets == pytest.approx(compute_capped_targets(sizes, weights, budget, 2))


def test_mix_meets_source_targets_deterministically(spark):
    rng = Random(2)
    sources = rng.choices(["hot", "mid", "tiny", None], [60, 25, 2, 13], k=900)
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    docs = create_documents_df(spark, rows, "source string")
    weights_df = create_local_df(
        spark, [("hot", 2.0), ("mid", 1.5), ("tiny", 3.0), (None, 0.3)], WEIGHT_SCHEMA
    )
    mix = plan_mix(docs, weights_df, budget=1, max_epochs=3)
    mixed_df = mix.with_repeats(docs)
    summary_df = mixed_df.groupBy("source", "target", "source_size").agg(
        F.sum(word_count() * F.col("repeats")), F.min("repeats"), F.max("repeats")
    )
    for (
        source,
        target,
        size,
        sampled_words,
        min_repeats,
        max_repeats,
    ) in summary_df.collect():
        assert abs(sampled_words - target) <= 30
        assert (min_repeats, max_repeats) == (
            (3, 3) if source == "tiny" else (target // size, target // size + 1)
        )
    assert_rows_equal(
        mix.repeated(docs),
        [row[:3] for row in mixed_df.collect() for _ in range(row.repeats)],
    )
    assert_rows_equal(
        plan_mix(docs.repartition(3), weights_df, 1, 3).with_repeats(docs),
        mixed_df.collect(),
    )
    assert (
        not plan_mix(docs, weights_df, 1, 3, seed=1)
        .with_repeats(docs)
        .exceptAll(mixed_df)
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [
        (1, None, "void"),
        (2, "a", "unlisted"),
        (3, "a", "negative"),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows, "source string"))
    weights = [
        ("odd", 0.0),
        ("odd", 1.0),
        ("odd", None),
        ("void", 5.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    mix = plan_mix(
        docs, create_local_df(spark, weights, WEIGHT_SCHEMA), budget=5, max_epochs=2
    )
    expected_repeats = [(doc_id, 2 * (source == "odd")) for doc_id, _, source in rows]
    assert_rows_equal(
        mix.with_repeats(docs).select("doc_id", "repeats"), expected_repeats
    )
    assert_rows_equal(mix.repeated(docs), docs.filter("source = 'odd'").collect() * 2)


def test_handles_empty_table_and_rejects_negative_budget(spark):
    docs = create_documents_df(spark, [], "source string")
    weights_df = create_local_df(spark, [], WEIGHT_SCHEMA)
    assert plan_mix(docs, weights_df, 1.5, 2).repeated(docs).isEmpty()
    with pytest.raises(ValueError):
        plan_mix(docs, weights_df, -1, 2)
