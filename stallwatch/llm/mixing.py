"""Mix sources according to target weights, with a cap on the number of epochs per source.

Water-filling allocates the budget in proportion to the source weights. When a source reaches its cap, the excess is
redistributed among the others until the budget is spent. Each source's target is then met with full epochs plus a
seeded sample of its documents. The plan has one row per source, so applying it needs no document-level join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.frames import with_exclusive_prefix_sum
from stallwatch.llm.words import word_count
from stallwatch.operators.joins import broadcast_if_small, lookup_join
from stallwatch.workspace import materialize, materialize_and_clean_up


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`, based on its `weight` and `source_size`. `budget` is a multiple of the total size.

    Each iteration runs one aggregation and caps at least one more source. If the budget exceeds the sum of the caps,
    every source reaches its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    prev_num_capped = None
    while True:
        is_capped = F.col("weight") * level > cap
        sum_cols = [
            F.col("source_size"),
            F.when(is_capped, cap),
            F.when(~is_capped, F.col("weight")),
        ]
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped), *map(F.zeroifnull, map(F.sum, sum_cols))
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = max((budget * total_size - capped_size) / uncapped_weight, level)
        prev_num_capped = num_capped


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(f"mix {seed}"), "doc_id", "text").alias("lot")


def _plan_epochs(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's full `epochs` and the sampling hashes that get one extra repeat.

    The extra repeat applies to hashes up to and including `last_lot`, and to `filler_lot`.
    """
    hash_sizes = materialize(
        doc_sizes.groupBy("source", "lot").agg(
            F.zeroifnull(F.sum("size")).alias("size")
        )
    )
    weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = lookup_join(
        hash_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
        "left",
    )
    sources = materialize(
        sources.withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        )
    )
    targets = broadcast_if_small(
        water_fill(sources, budget, max_epochs)
        .withColumn(
            "epochs", F.expr("zeroifnull(floor(try_divide(target, source_size)))")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )

    cumulative_sizes = lookup_join(
        with_exclusive_prefix_sum(hash_sizes, "source", ["lot"], "size", "before"),
        targets,
        ["source"],
    )
    sampled_by_source = cumulative_sizes.filter(
        "rest > 0 AND before + size <= rest"
    ).groupBy("source")
    partial_epochs = lookup_join(
        targets,
        sampled_by_source.agg(
            F.max("lot").alias("last_lot"), F.sum("size").alias("run")
        ),
        ["source"],
        "left",
    )
    partial_epochs = broadcast_if_small(
        partial_epochs.withColumn("gap", F.expr("rest - zeroifnull(run)"))
    )
    gap_fillers = (
        lookup_join(hash_sizes, partial_epochs, ["source"])
        .filter("(lot > last_lot) IS NOT FALSE AND abs(size - gap) < gap")
        .groupBy("source")
        .agg(F.expr("min_by(lot, (abs(size - gap), lot)) AS filler_lot"))
    )
    return lookup_join(partial_epochs, gap_fillers, ["source"], "left").drop(
        "weight", "rest", "run", "gap"
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets each document's repeat count. Deterministic for a given seed."""

    sources: DataFrame
    seed: int

    def _planned(self, docs: DataFrame, row_struct: Column) -> DataFrame:
        joined = lookup_join(
            docs.select(row_struct.alias("row"), "source", _sampling_hash(self.seed)),
            self.sources,
            ["source"],
            "left",
        )
        extra_repeat = F.expr("if(lot <= last_lot OR lot = filler_lot, 1, 0)")
        return joined.withColumn(
            "repeats", F.zeroifnull("epochs").cast("int") + extra_repeat
        )

    def with_repeats(self, docs: DataFrame) -> DataFrame:
        """Add `repeats`, and the `source_size` and `target` of the row's source."""
        added_cols = ["source_size", "target", "repeats"]
        return self._planned(docs, F.struct("*").dropFields(*added_cols)).select(
            "row.*", *added_cols
        )

    def repeated(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row replicated according to its repeat count."""
        return self._planned(docs, F.struct("*")).select(
            F.inline(F.array_repeat("row", F.col("repeats")))
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus size, using the per-source `weights` (`source`, `weight`).

    `size` defaults to the word count of `text`; null counts as 0. For a partial epoch, documents are sampled in a
    seeded order while they fit, followed by the one that best fills the remaining gap, so a source misses its target
    by at most half a document. Null sources and ids are treated as ordinary values. Sources with no positive weight
    or with zero size are excluded, and a source listed more than once uses its maximum weight. Duplicate rows each
    count toward the size and get the same repeat count.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the epochs can be negative")
    doc_sizes = docs.select(
        "source",
        _sampling_hash(seed),
        (word_count() if size is None else size).alias("size"),
    )
    sources = materialize_and_clean_up(
        docs.sparkSession, lambda: _plan_epochs(doc_sizes, weights, budget, max_epochs)
    )
    return MixPlan(broadcast_if_small(sources), seed)
