from collections import Counter, defaultdict
from heapq import heapreplace
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallwatch.llm.sharding import (
    assign_to_least_loaded,
    stored_size,
    with_shards,
    write_shards,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def assign_shards_greedily(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    return Counter(
        (size, heapreplace(heap, (heap[0][0] + size, heap[0][1]))[1])
        for size in sorted(sizes)[::-1]
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(database=None, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 12) | st.integers(1, 2000), st.integers(1, 200), max_size=8
    ),
    st.integers(1, 9),
)
def test_batch_assignment_matches_sequential_assignment(size_counts, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    assignments = {
        (size, shard): n
        for size in sorted(size_counts)[::-1]
        for shard, n in assign_to_least_loaded(heap, size, size_counts[size]).items()
    }
    assert assignments == assign_shards_greedily(
        Counter(size_counts).elements(), num_shards
    )


def test_shards_match_sequential_greedy_assignment(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.choice([1, 1, 3, 30])) for _ in range(500)]
    docs = create_documents_df(spark, enumerate(texts + texts[:40] + ["copy"] * 300))
    rows = with_shards(docs, 7).withColumn("size", stored_size()).collect()
    group_sizes = Counter()
    for row in rows:
        group_sizes[row.text, row.shard] += row.size
    assert sorted(row.doc_id for row in rows) == list(range(840))
    assert len(group_sizes) == len({row.text for row in rows})
    assert Counter(
        (size, shard) for (_, shard), size in group_sizes.items()
    ) == assign_shards_greedily(group_sizes.values(), 7)
    assert_contiguous_slots(rows)
    assert_rows_equal(with_shards(docs.repartition(3), 7), [row[:-1] for row in rows])


@pytest.mark.parametrize("rows_per_file", [None, 2])
def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, rows_per_file):
    docs = add_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    written_df = write_shards(
        with_shards(docs, 3), str(tmp_path / "shards"), rows_per_file
    )
    assert_rows_equal(
        written_df.drop("shard", "slot"), docs.drop("shard", "slot").collect()
    )
    assert_contiguous_slots(written_df.select("shard", "slot").collect())
    if rows_per_file:
        slot_spans_df = written_df.groupBy("_metadata.file_path").agg(
            F.expr("max(slot) - min(slot) AS span")
        )
        assert slot_spans_df.filter(f"span >= {rows_per_file}").isEmpty()


def test_colocates_rows_by_custom_group_column(spark):
    docs = create_documents_df(
        spark, [(n, "x" * n, n % 4 or None) for n in range(40)], "site int"
    )
    assert (
        with_shards(docs, 16, group="site").select("site", "shard").distinct().count()
        == 4
    )


def test_handles_empty_table_and_rejects_zero_shards(spark, tmp_path):
    assert write_shards(
        with_shards(create_documents_df(spark, []), 4), str(tmp_path / "shards")
    ).isEmpty()
    with pytest.raises(ValueError):
        with_shards(create_documents_df(spark, []), 0)
