import pytest
from pyspark.sql import functions as F

from stallwatch.llm import frames
from stallwatch.operators import joins
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
)


@pytest.mark.parametrize("sieve_cells", [1, 1 << 21], ids=["saturated", "roomy"])
def test_filter_is_exact_when_lookup_exceeds_broadcast_limit(
    spark, configure, monkeypatch, sieve_cells
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "_SIEVE_CELLS", sieve_cells)
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [(n, f"text {n // 2}") for n in range(600)] + make_edge_case_rows()
        )
    )
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    in_lookup = F.expr("(doc_id % 3 = 0) IS NOT FALSE")
    lookup_df = docs.filter(in_lookup).select(
        *(expr.alias(name) for name, expr in join_keys.items())
    )
    assert_rows_equal(
        frames.filter_by_lookup(docs, lookup_df, "semi", **join_keys),
        docs.filter(in_lookup).collect(),
    )
    assert_rows_equal(
        frames.filter_by_lookup(docs, lookup_df, "anti", **join_keys),
        docs.filter(~in_lookup).collect(),
    )
