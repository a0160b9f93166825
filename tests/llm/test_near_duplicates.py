import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwatch.llm import near_duplicates
from stallwatch.llm.near_duplicates import (
    SHINGLES_PER_TILE,
    drop_near_duplicates,
    similarity_classes,
)
from stallwatch.llm.set_trie import RankedSets, find_similar_sets
from stallwatch.llm.shingles import SimilarityConfig
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def cluster_by_brute_force(rows, similarity):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.words + 1, 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    degrees = [0] * len(rows)
    components = [{n} for n in range(len(rows))]
    numerator, denominator = similarity.ratio.as_integer_ratio()
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and denominator * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= numerator * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in components
    ]
    return [
        (doc_id, len(shingle_sets[n]), component_ids[n], degrees[n])
        for n, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_rows():
    """Build rows with dense and sparse clusters, an edit chain, prefixes, a shared passage, duplicates and short texts."""
    rng = Random(1)
    dense_base, sparse_base, chain_text, prefix_base, shared_passage = (
        generate_text(rng, length) for length in (220, 70, 120, 90, 60)
    )
    texts = [
        replace_random_words(rng, dense_base, rng.choice([1, 1, 1, 2, 4]))
        for _ in range(40)
    ]
    texts += [
        replace_random_words(rng, sparse_base, rng.randint(0, 2)) for _ in range(40)
    ]
    texts += [chain_text := replace_random_words(rng, chain_text, 1) for _ in range(25)]
    texts += [" ".join(prefix_base.split()[:length]) for length in range(1, 90)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(40)]
    texts += [*rng.sample(texts, 20), dense_base.upper().replace(" ", "\n\t"), "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, dense_base)]


@settings(database=None, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 150), max_size=12), min_size=1, max_size=12),
    st.sampled_from([0, 5, 140]),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_trie_similar_pairs_match_brute_force(deltas, base_size, threshold):
    sets = [delta ^ set(range(-1, base_size)) for delta in deltas]
    indices = np.arange(len(sets))
    results = find_similar_sets(
        RankedSets(pa.array(map(sorted, sets))), indices, indices, threshold
    )
    assert sorted((a, b) for a, matches in results for b in matches) == [
        (a, b)
        for a, b in combinations(indices, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [
        (SimilarityConfig(3, 0.9), SHINGLES_PER_TILE),
        (SimilarityConfig(3, 0.9), 6000),
        (SimilarityConfig(2, 0.5), 12_000),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity, tile_shingles):
    rows = make_near_duplicate_rows()
    clusters_df = similarity_classes(
        add_conflicting_columns(create_documents_df(spark, rows)),
        similarity,
        tile_shingles,
    )
    assert_rows_equal(clusters_df, cluster_by_brute_force(rows, similarity))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs, tile_shingles=6000)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(
            rows, cluster_by_brute_force(rows, SimilarityConfig())
        )
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_scales_linearly_with_large_cluster_and_shared_passage(spark, monkeypatch):
    rng = Random(2)
    base_text = generate_text(rng, 300)
    shared_passage = generate_text(rng, 60)
    texts = [replace_random_words(rng, base_text, 1) for _ in range(2000)] + [
        f"{shared_passage} {generate_text(rng, 90)}" for _ in range(2000)
    ]
    assignment_counts = []
    assign_tiles = near_duplicates._seats

    def assign_tiles_spy(members, tile_shingles):
        assignment_counts.append(assign_tiles(members, tile_shingles).count())
        return assign_tiles(members, tile_shingles)

    monkeypatch.setattr(near_duplicates, "_seats", assign_tiles_spy)
    clusters_df = similarity_classes(
        create_documents_df(spark, enumerate(texts)),
        SimilarityConfig(3, 0.9),
        tile_shingles=50_000,
    )
    expected = [(0, 1999)] * 2000 + [(doc_id, 0) for doc_id in range(2000, 4000)]
    assert_rows_equal(clusters_df.select("component_id", "n_links"), expected)
    assert assignment_counts[0] <= len(texts)


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert similarity_classes(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimilarityConfig(5, 0)
