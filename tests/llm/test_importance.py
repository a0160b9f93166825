import math
from random import Random

import pytest

from stallwatch.llm.importance import fit_log_ratios, resample, select_by_labels
from stallwatch.operators.frames import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, good boolean"


def corrupt_text(rng: Random, text: str) -> str:
    """Return a deliberately low-quality version of the text, using a randomly chosen corruption."""
    words = text.split()
    variants = [
        text.upper().replace(" ", "!! "),
        " | ".join(words),
        f"{words[0]} " * 40,
        f"{text} dolt and oaf and twit",
    ]
    return rng.choice(variants)


@pytest.mark.parametrize("k", [0, 1, 137, 300, 301])
def test_selects_top_k_by_sampling_key(spark, k):
    rng = Random(1)
    docs = create_documents_df(
        spark,
        [(n, generate_text(rng, 20, "ab" if n % 2 else "xyz")) for n in range(300)],
    )
    selection = resample(docs, fit_log_ratios(docs, docs.filter("doc_id % 2 = 1")), k)
    top_k = sorted(selection.draws.collect(), key=lambda row: -row.draw_key)[:k]
    assert_rows_equal(
        selection.kept(docs).select("doc_id"), [(row.doc_id,) for row in top_k]
    )
    assert all(row.doc_id % 2 for row in top_k[:137])


def test_samples_documents_in_proportion_to_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'even', 'odd') AS text"
    )
    selection = resample(
        docs, fit_log_ratios(docs, docs.filter("text = 'even' OR doc_id % 8 = 1")), 1000
    )
    log_weights = dict(
        selection.verdicts()
        .filter("doc_id < 2")
        .select("doc_id", "log_weight")
        .collect()
    )
    assert log_weights == pytest.approx(
        {0: math.log(0.8 / 0.5), 1: math.log(0.2 / 0.5)}, abs=1e-3
    )
    assert selection.verdicts().filter(
        "kept AND doc_id % 2 = 0"
    ).count() == pytest.approx(800, abs=45)


def test_drops_unlabelled_low_quality_text_and_keeps_clean_text_of_any_length(spark):
    rng = Random(2)
    texts = [
        (
            corrupt_text(rng, generate_text(rng, 60))
            if n % 4 == 0
            else generate_text(rng, 60)
        )
        for n in range(1600)
    ]
    clean_rows = [
        (2001, generate_text(rng, 30_000)),
        (2002, generate_text(rng, 1)),
        *((3001 + 4 * n, texts[-1]) for n in range(800)),
    ]
    labels_df = create_local_df(
        spark, [(n, n % 4 != 0) for n in range(800)], LABEL_SCHEMA
    )
    decisions_df = select_by_labels(
        create_documents_df(spark, [*enumerate(texts), *clean_rows]), labels_df
    ).verdicts()
    misclassified_ids = [
        row.doc_id
        for row in decisions_df.filter(
            "doc_id >= 800 AND kept = (doc_id % 4 = 0)"
        ).collect()
    ]
    assert len(misclassified_ids) <= 4
    assert not {2001, 2002} & set(misclassified_ids)


def test_single_toxic_word_outweighs_bigram_noise_in_large_corpus(spark):
    rng = Random(4)
    vocabulary = generate_text(rng, 5000).split()
    # Every fourth document contains one synthetic toxic word.
    toxic_words = [f"dolt{letter}" for letter in "abcdefghijklmnopqrst"]
    last_words = [rng.choice(vocabulary if n % 4 else toxic_words) for n in range(6000)]
    docs = create_documents_df(
        spark,
        enumerate(
            " ".join([*rng.choices(vocabulary, k=600), last_word])
            for last_word in last_words
        ),
    )
    labels_df = create_local_df(
        spark, [(n, n % 4 != 0) for n in range(5000)], LABEL_SCHEMA
    )
    decisions_df = select_by_labels(docs, labels_df).verdicts()
    assert (
        decisions_df.filter("doc_id >= 5000 AND kept = (doc_id % 4 = 0)").count() <= 50
    )


def test_good_formatting_does_not_outweigh_toxic_word(spark):
    rng = Random(5)
    vocabulary = generate_text(rng, 500).split()
    punctuation = [*".,;:?", "", "", ""]

    def make_text(n):
        words = [
            rng.choice([word, word.title()]) + rng.choice(punctuation)
            for word in rng.sample(vocabulary, 300)
        ]
        words = words[: rng.choice([20, 80, 300])]
        # Synthetic negative examples: badly formatted text, or otherwise clean prose with one toxic word.
        return (
            " | ".join(words).upper()
            if n % 8 == 0
            else " ".join(words + ["dolt"] * (n % 8 == 4))
        )

    labels_df = create_local_df(
        spark, [(n, n % 4 != 0) for n in range(3000)], LABEL_SCHEMA
    )
    decisions_df = select_by_labels(
        create_documents_df(spark, [(n, make_text(n)) for n in range(4000)]), labels_df
    ).verdicts()
    assert (
        decisions_df.filter("doc_id >= 3000 AND kept = (doc_id % 4 = 0)").count() <= 15
    )


@pytest.fixture(scope="module")
def is_kept(spark):
    """Return a function that checks whether a text is selected, given its word count and toxic word positions."""
    rng = Random(6)
    vocabulary = generate_text(rng, 3000).split()
    # Every fourth labelled document contains three synthetic toxic words.
    toxic_words = [f"dolt{letter}" for letter in "abcde"]

    def make_text(length, toxic_positions):
        words = rng.choices(vocabulary, k=length)
        for position in toxic_positions:
            words[position] = toxic_words[position % len(toxic_words)]
        return " ".join(words)

    docs = create_documents_df(
        spark,
        [
            (n, make_text(100, [] if n % 4 else rng.sample(range(100), 3)))
            for n in range(2000)
        ],
    )
    selection = select_by_labels(
        docs,
        create_local_df(spark, [(n, n % 4 != 0) for n in range(2000)], LABEL_SCHEMA),
    )
    return lambda length, toxic_positions: not selection.kept(
        create_documents_df(spark, [(2000, make_text(length, toxic_positions))])
    ).isEmpty()


@pytest.mark.parametrize("start", [0, 998, 10_250, 20_118])
def test_drops_long_text_with_toxic_passage_at_any_position(is_kept, start):
    assert not is_kept(20_123, range(start, start + 5))


def test_drops_very_long_text_with_toxic_words_throughout(is_kept):
    assert not is_kept(100_000, range(0, 100_000, 61))


@pytest.mark.parametrize("length", [1000, 1001, 20_123, 100_000])
def test_keeps_long_clean_text(is_kept, length):
    assert is_kept(length, [])


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    rows = [
        (
            n,
            (
                generate_text(rng, 30)
                if n % 2
                else generate_text(rng, 30).upper().replace(" ", "$$ ")
            ),
        )
        for n in range(60)
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    labels = [(n, n % 2 == 1) for n in range(60)] + [
        (0, True),
        (1, None),
        (None, False),
        (777, True),
    ]
    selection = select_by_labels(docs, create_local_df(spark, labels, LABEL_SCHEMA))
    decisions_df = selection.verdicts()
    assert decisions_df.count() == docs.count()
    assert_rows_equal(
        decisions_df.filter("doc_id IN (9000, 9001)").select("log_weight"), [(0.0,)] * 2
    )
    assert_rows_equal(
        decisions_df.filter("doc_id IN (0, 1, 8999)").select("kept"),
        [(False,), (True,), (True,), (True,)],
    )
    assert selection.kept(docs).schema == docs.schema
    assert_rows_equal(
        selection.kept(docs).select("doc_id"),
        decisions_df.filter("kept").select("doc_id").collect(),
    )


@pytest.mark.parametrize(
    "labels", [[], [(9003, True), (9004, True)], [(9003, False), (9004, False)]]
)
def test_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    docs = create_documents_df(spark, make_edge_case_rows())
    assert (
        select_by_labels(docs, create_local_df(spark, labels, LABEL_SCHEMA))
        .kept(docs)
        .count()
        == docs.count()
    )


def test_handles_empty_table(spark):
    assert (
        select_by_labels(
            create_documents_df(spark, []),
            create_local_df(spark, [(1, True)], LABEL_SCHEMA),
        )
        .verdicts()
        .isEmpty()
    )
