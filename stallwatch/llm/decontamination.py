"""Benchmark decontamination of training documents, using spaced seeds to tolerate word substitutions.

A document overlaps a benchmark item when they share a window of words, allowing for a few substitutions.
A seed is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored. At least one mask avoids
any allowed set of substitutions, so joining on seeds finds every overlap. Each candidate is then verified by comparing
the surrounding words. A Bloom filter of the benchmark's seeds drops nearly all non-matching seeds before the shuffle.

Words are lowercased runs of letters and digits.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.frames import filter_by_lookup, join_lookup
from stallwatch.operators.frames import first_per_key
from stallwatch.operators.joins import (
    broadcast_if_small,
    lookup_join,
    apply_bloom_filter,
)
from stallwatch.workspace import materialize

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. Rejects `masks` that could miss a `window` with up to `substitutions` replaced words."""

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.window > 32:
            raise ValueError("a window has at most 32 words")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"these masks can miss {self.window} words with {self.substitutions} substitutions"
            )

    def tolerance(self, length: int) -> int:
        """Return how many of the allowed substitutions are always tolerated in `length` words; -1 if no mask fits."""
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for substituted_positions in combinations(range(length), count):
                if not any(
                    placement.isdisjoint(substituted_positions)
                    for placement in placements
                ):
                    return count - 1
        return self.substitutions

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _extract_seeds(
    texts: DataFrame, keys: list[Column | str], seeds: SpacedSeeds
) -> DataFrame:
    """Return each `seed` with its position `at` in the hashed `words` array, which codegen passes by reference."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    position = F.col("at")

    def hash_seed(mask: str) -> Column:
        selected_words = (
            F.get("words", position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(int(mask, 2)), *selected_words),
        )

    # Use an outer explode: with a plain one, Catalyst tokenizes the text a second time to filter out empty arrays.
    return (
        texts.select(
            *keys, F.transform(words, lambda word: F.xxhash64(word)).alias("words")
        )
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .withColumn("seed", F.explode_outer(F.array(*map(hash_seed, seeds.masks))))
        .filter("seed IS NOT NULL")
    )


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the words that a window containing the seed can cover, null-padded before the start of the text."""
    num_preceding = F.least("at", F.lit(seeds.reach))
    context = F.slice(
        "words", F.col("at") - num_preceding + 1, num_preceding + seeds.window
    )
    return F.concat(F.array_repeat(F.lit(None), seeds.reach - num_preceding), context)


def _document_keys() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def _build_seed_tables(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the Bloom-filtered document seeds and all benchmark seeds, each with its context words."""
    item_seeds = materialize(
        _extract_seeds(benchmark, ["item_id"], seeds)
        .select(
            "item_id",
            "seed",
            _seed_context(seeds),
            F.least(F.size("words"), F.lit(seeds.window)),
        )
        .toDF("item_id", "seed", "theirs", "width")
        .distinct()
    )
    keys = _document_keys()
    doc_seeds = apply_bloom_filter(
        _extract_seeds(
            docs, [value.alias(name) for name, value in keys.items()], seeds
        ),
        item_seeds,
        "seed",
    )
    # End the stage here. Fused with the later comparisons, the per-word loop would be too large for the JVM to compile.
    doc_seeds = materialize(
        doc_seeds.select(*keys, "at", "seed", _seed_context(seeds).alias("ours"))
    )
    return doc_seeds, item_seeds


def _windows(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return every document `window` that matches an `item_id`. The result may contain duplicates."""
    keys = _document_keys()
    word_matches = F.zip_with(
        "ours", "theirs", lambda doc_word, item_word: doc_word == item_word
    )
    candidates = lookup_join(doc_seeds, item_seeds, ["seed"]).withColumn(
        "equal", word_matches
    )

    def build_bitmask(predicate: str) -> Column:
        bits = (
            f"shiftleft(bigint(get(equal, {n}) {predicate}), {n})"
            for n in range(seeds.reach + seeds.window)
        )
        return F.expr(" | ".join(bits))

    tolerance = F.lit([seeds.tolerance(length) for length in range(seeds.window + 1)])[
        F.col("width")
    ]
    window_mask = F.expr("shiftleft(shiftleft(1L, width) - 1, shift)")
    start = F.col("at") - seeds.reach + F.col("shift")
    return (
        candidates.withColumns(
            {"replaced": build_bitmask("IS FALSE"), "absent": build_bitmask("IS NULL")}
        )
        .withColumn("shift", F.explode(F.lit(list(range(seeds.reach + 1)))))
        .filter(window_mask.bitwiseAND(F.col("absent")) == 0)
        .filter(F.bit_count(window_mask.bitwiseAND(F.col("replaced"))) <= tolerance)
        .select(
            *keys,
            "item_id",
            F.struct(start.alias("start"), (start + F.col("width")).alias("end")).alias(
                "window"
            ),
        )
    )


def _merge_spans(windows: Column) -> Column:
    def merge_window(spans: Column, window: Column) -> Column:
        last_span = F.try_element_at(spans, F.lit(-1))
        merged_span = last_span.withField(
            "end", F.greatest(last_span["end"], window["end"])
        )
        updated_spans = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), merged_span
        )
        return F.when(window["start"] <= last_span["end"], updated_spans).otherwise(
            F.array_append(spans, window)
        )

    return F.aggregate(F.sort_array(windows), F.array().cast(_SPANS_TYPE), merge_window)


def with_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents `contaminated` by the `benchmark` (`item_id`, `text`) and add the matching `items` and `spans`.

    `spans` are zero-based, end-exclusive word ranges, and `overlap_words` is their total length.
    An item shorter than the window must match in full, within the masks' substitution tolerance for its length. Items
    shorter than every mask are ignored. Null and empty texts never match, and long texts are not truncated. An item
    with a null ID counts as contamination but is omitted from `items`. Duplicates in either input don't affect matches.
    """
    keys = _document_keys()
    overlaps = (
        _windows(*_build_seed_tables(docs, benchmark, seeds), seeds)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            _merge_spans(F.collect_set("window")).alias("spans"),
        )
    )
    spans = F.coalesce("spans", F.array())
    return join_lookup(docs, broadcast_if_small(overlaps), **keys).withColumns(
        {
            "contaminated": F.size(spans) > 0,
            "overlap_words": F.aggregate(
                spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
            ),
            "items": F.coalesce("items", F.array()),
            "spans": spans,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that `with_overlaps` would flag as contaminated.

    One overlap is enough, so candidates are first checked against one passage per seed. Only unmatched documents are
    checked against the rest, so an instruction shared by thousands of items costs the same as a single item.
    """
    keys = _document_keys()
    doc_seeds, passages = _build_seed_tables(
        docs, benchmark.select(F.lit(0).alias("item_id"), "text"), seeds
    )
    representatives = materialize(
        first_per_key(passages, ["seed"], ["width", "theirs"])
    )
    initial_matches = broadcast_if_small(
        _windows(doc_seeds, representatives, seeds).select(*keys).distinct()
    )
    remaining_matches = (
        _windows(
            lookup_join(doc_seeds, initial_matches, list(keys), "anti"), passages, seeds
        )
        .select(*keys)
        .distinct()
    )
    return filter_by_lookup(
        docs, initial_matches.union(remaining_matches), "anti", **keys
    )
