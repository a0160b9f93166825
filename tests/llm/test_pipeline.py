from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from stallwatch.operators.frames import create_local_df
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_sharding import assert_contiguous_slots

CLEAN = range(120)
JUNK = range(200, 240)
COPY = 300
NEAR_COPY = 301
LEAK = 302


@pytest.fixture
def folder(spark, tmp_path):
    labels = (
        [(n, 1, 0) for n in CLEAN[::2]]
        + [(n, 0, None) for n in JUNK[::2]]
        + [(1, None, None)]
    )
    create_local_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = create_local_df(
        spark, [(0, generate_text(Random(0), 25))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_all_stages_with_edge_case_rows(spark, folder):
    rng = Random(1)
    texts = {n: generate_text(rng, 150) for n in CLEAN}
    # Deliberately garbled texts.
    texts |= {n: generate_text(rng, 80).upper().replace(" ", "$$$ ") for n in JUNK}
    texts |= {COPY: texts[5], NEAR_COPY: replace_random_words(rng, texts[6], 2)}
    texts[LEAK] = (
        f"{generate_text(rng, 90)} {replace_random_words(rng, generate_text(Random(0), 25), 2)}"
    )
    rows = [
        (doc_id, text, "b" if doc_id % 4 == 0 else "a")
        for doc_id, text in texts.items()
    ]
    docs = add_conflicting_columns(
        create_documents_df(
            spark,
            rows + [(*row, None) for row in make_edge_case_rows()],
            "source string",
        )
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    result_df = corpus_pipeline.run(spark, folder)
    assert sorted(result_df.columns) == sorted(docs.columns)
    result_rows = result_df.select("doc_id", "shard", "slot").collect()
    repeats = Counter(row.doc_id for row in result_rows if row.doc_id in texts)
    assert set(repeats) == set(CLEAN)
    assert set(repeats.values()) == {1, 2}
    assert len(
        {(row.doc_id, row.shard) for row in result_rows if row.doc_id in texts}
    ) == len(CLEAN)
    assert_contiguous_slots(result_rows)


def test_empty_input_produces_empty_output(spark, folder):
    create_documents_df(spark, [], "source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert result_df.isEmpty()
