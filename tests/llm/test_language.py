from random import Random
from string import ascii_lowercase

import pyarrow as pa

from stallwatch.llm.language import UNDETERMINED, fit, with_language
from stallwatch.operators.frames import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

EXAMPLE_SCHEMA = "text string, lang string"


def test_classifies_held_out_texts_with_more_than_eight_languages(spark):
    rng = Random(1)
    alphabets = {f"l{i}": rng.sample(ascii_lowercase, 9) for i in range(10)}
    alphabets["han"] = "漢字文語言本日"
    boilerplate = generate_text(rng, 8, alphabets["l0"])

    def create_examples_df(rows_per_language):
        rows = [
            (f"{generate_text(rng, 40, letters)} {boilerplate}", lang)
            for lang, letters in [*alphabets.items()] * rows_per_language
        ]
        return create_local_df(spark, rows, EXAMPLE_SCHEMA)

    predictions_df = with_language(create_examples_df(10), fit(create_examples_df(30)))
    assert predictions_df.filter(
        "lang_pred != lang OR score NOT BETWEEN 0.3 AND 1"
    ).isEmpty()


def test_saturated_filter_false_positives_do_not_inflate_score(spark):
    rng = Random(2)
    rows = [
        (generate_text(rng, 1300, "abcdefghijklm"), "big"),
        (generate_text(rng, 10, "uvwxyz"), "small"),
    ]
    filters = fit(create_local_df(spark, rows, EXAMPLE_SCHEMA), cell_bits=13)
    assert filters.languages == ["big", "small"]
    assert filters.false_positive_rates[0] > 0.6
    small_prediction, unknown_prediction = filters.identify(
        pa.array(
            [generate_text(rng, 300, "uvwxyz"), generate_text(rng, 300, "αβγδεζηθικ")]
        )
    )
    assert small_prediction["lang_pred"].as_py() == "small"
    assert unknown_prediction["score"].as_py() < 0.3


def test_handles_edge_case_rows(spark):
    examples = [
        ("bbb " * 9, "b"),
        ("bbb " * 9, "b"),
        ("ccc", "c"),
        (None, "d"),
        ("123", "e"),
        ("qqq", None),
    ]
    filters = fit(
        add_conflicting_columns(create_local_df(spark, examples, EXAMPLE_SCHEMA))
    )
    assert filters.languages == ["b", "c"]
    rows = [*make_edge_case_rows(), (1, "CCC!"), (2, "ccc bbb")]
    predictions_df = with_language(
        add_conflicting_columns(create_documents_df(spark, rows)), filters
    )
    expected = {1: "c"} | dict.fromkeys([9000, 9001, 9002, 9004], UNDETERMINED)
    assert_rows_equal(
        predictions_df.filter("doc_id != 8999").select("doc_id", "lang_pred"),
        [
            (doc_id, expected.get(doc_id, "b"))
            for doc_id, _ in rows
            if doc_id not in (None, 8999)
        ],
    )
    assert predictions_df.filter(
        "score BETWEEN 0 AND if(lang_pred = 'und', 0, 1)"
    ).count() == len(rows)


def test_handles_empty_tables(spark):
    filters = fit(create_local_df(spark, [], EXAMPLE_SCHEMA))
    assert_rows_equal(
        with_language(create_documents_df(spark, [(1, "text")]), filters),
        [(1, "text", UNDETERMINED, 0.0)],
    )
    assert with_language(create_documents_df(spark, []), filters).collect() == []
