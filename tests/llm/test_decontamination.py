from random import Random

import numpy as np
import pytest

from stallwatch.llm import decontamination
from stallwatch.llm.decontamination import SpacedSeeds, drop_contaminated, with_overlaps
from stallwatch.operators.frames import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


def find_matching_positions(text, item):
    """Return the word positions in the text covered by windows that match the item, comparing all window pairs."""
    doc_array, item_array = np.array(text.split()), np.array(item.split())
    width = min(len(item_array), 13)
    if len(doc_array) < width:
        return set()
    doc_array, item_array = (
        np.lib.stride_tricks.sliding_window_view(words, width)
        for words in (doc_array, item_array)
    )
    min_mismatches = (doc_array[:, None] != item_array).sum(axis=2).min(axis=1)
    tolerance = SpacedSeeds().tolerance(width) if min_mismatches.min() <= 2 else -1
    return {
        start + offset
        for start in np.flatnonzero(min_mismatches <= tolerance)
        for offset in range(width)
    }


def test_overlaps_match_brute_force(spark):
    rng = Random(1)
    items = [
        generate_text(rng, length) for length in (6, 7, 10, 12, 13, 13, 20, 40)
    ] + ["la " * 19 + "la"]

    def make_noisy_quote():
        words = rng.choice(items).split()
        words = words[rng.choice([0, 0, 0, 3]) :]
        return replace_random_words(
            rng, " ".join(words), rng.randint(0, len(words) // 4)
        )

    texts = [
        " ".join(make_noisy_quote() for _ in range(rng.randint(1, 3)))
        for _ in range(250)
    ]
    result_rows = with_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_local_df(spark, list(enumerate(items)), ITEM_SCHEMA),
    ).collect()
    assert 100 < sum(row.contaminated for row in result_rows) < 230
    for row in result_rows:
        matches_by_item = [find_matching_positions(row.text, item) for item in items]
        positions = sorted(set().union(*matches_by_item))
        assert row["items"] == [
            item_id for item_id, matches in enumerate(matches_by_item) if matches
        ]
        assert [
            position for span in row.spans for position in range(*span)
        ] == positions
        assert (row.contaminated, row.overlap_words) == (
            bool(positions),
            len(positions),
        )


def test_instruction_shared_by_many_items_is_compared_once(spark, monkeypatch):
    rng = Random(4)
    instruction = generate_text(rng, 20)
    shared_phrase = generate_text(rng, 11)
    items = [f"{instruction} {generate_text(rng, 20)}" for _ in range(300)]
    # The last two texts match only seeds common to the last two items, but each overlaps a different one of those items.
    items += [
        f"{generate_text(rng, 12)} {shared_phrase}",
        f"{shared_phrase} {generate_text(rng, 12)}",
    ]
    texts = [f"{instruction} {generate_text(rng, 20)}" for _ in range(300)]
    texts += [
        generate_text(rng, 40),
        f"up down {shared_phrase}",
        f"{shared_phrase} up down",
    ]
    join_row_counts = []
    original_windows = decontamination._windows

    def windows_spy(doc_seeds, item_seeds, seeds):
        join_row_counts.append(doc_seeds.join(item_seeds, "seed").count())
        return original_windows(doc_seeds, item_seeds, seeds)

    monkeypatch.setattr(decontamination, "_windows", windows_spy)
    clean_df = drop_contaminated(
        create_documents_df(spark, enumerate(texts)),
        create_local_df(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert_rows_equal(clean_df.select("doc_id"), [(300,)])
    assert sum(join_row_counts) < 3 * 20 * len(texts)


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    item = generate_text(rng, 30)
    null_id_item = generate_text(rng, 15)
    benchmark_df = add_conflicting_columns(
        create_local_df(
            spark,
            [(1, item), (1, item), (None, null_id_item), (2, None), (3, "")],
            ITEM_SCHEMA,
        )
    )
    contaminated_rows = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{generate_text(rng, 60_000)} {item}"),
        (None, item),
        (None, item),
    ]
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [*contaminated_rows, (3, null_id_item), *make_edge_case_rows()]
        )
    )
    assert_rows_equal(
        with_overlaps(docs, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "items", "spans"),
        [
            (1, [1], [(0, 30)]),
            (2, [1], [(60_000, 60_030)]),
            (3, [], [(0, 15)]),
            *[(None, [1], [(0, 30)])] * 2,
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df),
        add_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows())
        ).collect(),
    )


def test_handles_empty_tables(spark):
    text = generate_text(Random(3), 20)
    assert with_overlaps(
        create_documents_df(spark, []), create_local_df(spark, [(1, text)], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, text)]),
            create_local_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("1111111",))
