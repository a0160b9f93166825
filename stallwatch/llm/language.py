"""Language identification using bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored side by side,
one bit per language in every cell, so the AND of an n-gram's cells is a bitmask of the languages that contain it. A
text is assigned the language that matches the most of its n-grams, after correcting for each filter's false positives.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.llm.words import (
    TokenizedTexts,
    to_code_points,
    classify_code_points,
    map_texts,
    batch_slices,
    sanitize_text,
    splitmix64,
)
from stallwatch.operators.frames import create_local_df
from stallwatch.workspace import materialize, scratch_space

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
# An n-gram's cell indices are three non-overlapping bit fields of its 64-bit hash.
_PROBE_SHIFTS, _MAX_CELL_BITS = (0, 21, 42), 21
# An n-gram this much rarer in one language than in another is treated as noise from quotations and boilerplate.
_NOISE_RATIO = 0.25
# A task flushes its buffered word counts as n-gram counts once the buffer exceeds this many bytes.
_WORD_BUFFER_BYTES = 32 << 20


def _letter_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the letter n-grams of each lowercased, space-padded word, indexed by length and start position.

    Also return a mask of valid n-grams (within one word and containing a letter) and each character's word index.
    """
    code_points, word_ids = to_code_points(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
        )
    )
    keep_mask = (
        classify_code_points(
            code_points,
            lambda character: character == " "
            or unicodedata.category(character)[0] in "LM",
        )
        > 0
    )
    hashes = splitmix64(code_points[keep_mask])
    word_ids = word_ids[keep_mask]
    has_letter = code_points[keep_mask] != ord(" ")
    ngrams = np.zeros((_MAX_NGRAM_LENGTH, len(hashes)), np.uint64)
    is_valid = np.zeros((_MAX_NGRAM_LENGTH, len(hashes)), bool)
    ngrams[0], is_valid[0] = hashes, has_letter
    has_letter[:-1] |= has_letter[1:]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams[offset, :-offset] = (
            splitmix64(ngrams[offset - 1, :-offset]) + hashes[offset:]
        )
        is_valid[offset, :-offset] = (
            word_ids[:-offset] == word_ids[offset:]
        ) & has_letter[:-offset]
    return ngrams.view(np.int64), is_valid, word_ids


@dataclass(frozen=True)
class LanguageFilters:
    """`cells[group, cell]` holds one bit per language in a group of eight. `languages` is ordered most common first."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's predicted language and its n-gram match rate, corrected for false positives."""
        tokens = TokenizedTexts(texts)
        ngrams, is_valid, word_ids = _letter_ngrams(tokens.vocabulary)
        word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))

        def count_per_text(ngram_mask: np.ndarray) -> np.ndarray:
            return tokens.total(
                np.add.reduceat(
                    ngram_mask.sum(axis=0, dtype=np.uint8), word_starts, dtype=np.int64
                )
            )

        probes = [
            ngrams >> shift & (self.cells.shape[1] - 1) for shift in _PROBE_SHIFTS
        ]
        ngram_counts = np.maximum(count_per_text(is_valid), 1)
        scores = np.zeros((len(self.languages) + 1, len(texts)))
        for lang_index, fp_rate in enumerate(self.false_positive_rates):
            group, bit = divmod(lang_index, 8)
            if bit == 0:
                masks = reduce(
                    np.bitwise_and, (self.cells[group].take(probe) for probe in probes)
                )
            scores[lang_index] = (
                count_per_text(masks >> bit & is_valid) / ngram_counts - fp_rate
            ) / max(1 - fp_rate, 1e-9)

        has_letter = (
            tokens.total(pc.match_substring_regex(tokens.vocabulary, r"\pL")) > 0
        )
        scores = scores.clip(0, 1) * has_letter
        best_indices = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=0)], ["lang_pred", "score"]
        )


def _sum_counts(counts: pa.Table, key: str) -> pa.Table:
    summed = counts.group_by(["lang", key], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return summed.rename_columns({"count_sum": "count"})


def _word_counts_to_ngrams(word_counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    for batch in (
        _sum_counts(pa.concat_tables(word_counts), "word").combine_chunks().to_batches()
    ):
        for sub_batch in (
            batch[row_slice] for row_slice in batch_slices(batch["word"], 256 << 10)
        ):
            ngrams, is_valid, word_ids = _letter_ngrams(sub_batch["word"])
            ngram_rows = sub_batch.drop_columns("word").take(
                np.broadcast_to(word_ids, is_valid.shape)[is_valid]
            )
            yield from _sum_counts(
                pa.table(ngram_rows).append_column("gram", [ngrams[is_valid]]), "gram"
            ).to_batches()


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by `lang` and `gram`. Words are pre-aggregated so each is split only once per flush."""
    buffer = []
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"])
    ):
        for lang in sub_batch["lang"].unique():
            tokens = TokenizedTexts(
                sub_batch["text"].filter(pc.equal(sub_batch["lang"], lang))
            )
            columns = [
                pa.repeat(lang, len(tokens.vocabulary)),
                tokens.vocabulary,
                np.bincount(tokens.ids),
            ]
            buffer.append(pa.table(columns, ["lang", "word", "count"]))
        if sum(table.nbytes for table in buffer) > _WORD_BUFFER_BYTES:
            yield from _word_counts_to_ngrams(buffer)
            buffer = []
    if buffer:
        yield from _word_counts_to_ngrams(buffer)


def _aggregate_ngram_counts(examples_df: DataFrame) -> DataFrame:
    labelled_df = examples_df.filter("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_partition_ngrams, "lang string, gram bigint, count bigint"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def fit(
    examples_df: DataFrame, cell_bits: int = 20, min_share: float = 2e-6
) -> LanguageFilters:
    """Build Bloom filters with 2^`cell_bits` cells from the `text` and `lang` columns of all examples.

    A language's filter holds the n-grams with a relative frequency of at least `min_share` that aren't far more common
    in another language. Examples with no language or no letters are ignored, and duplicates are counted each time.
    """
    if cell_bits > _MAX_CELL_BITS:
        raise ValueError(f"a filter has at most 2^{_MAX_CELL_BITS} cells")
    spark = examples_df.sparkSession
    with scratch_space(spark):
        counts_df = materialize(_aggregate_ngram_counts(examples_df))
        totals = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
        totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"the examples are in more than {MAX_LANGUAGES} languages")
        lang_lookup = [
            (*total, *divmod(lang_index, 8)) for lang_index, total in enumerate(totals)
        ]
        lang_lookup = create_local_df(
            spark, lang_lookup, "lang string, total bigint, `group` int, bit int"
        )
        probes = [
            F.shiftright("gram", shift).bitwiseAND(2**cell_bits - 1).cast("int")
            for shift in _PROBE_SHIFTS
        ]
        masks_df = materialize(
            counts_df.join(F.broadcast(lang_lookup), "lang")
            .withColumn("share", F.col("count") / F.col("total"))
            .filter(F.col("share") >= min_share)
            .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
            .filter(F.col("share") >= _NOISE_RATIO * F.col("top_share"))
            .withColumn("cell", F.explode(F.array(*probes)))
            .groupBy("group", "cell")
            .agg(F.expr("bit_or(shiftleft(1, bit)) AS mask"))
        )
        cells = np.zeros(((len(totals) + 7) // 8, 2**cell_bits), np.uint8)
        for group, group_cells in enumerate(cells):
            group_masks = masks_df.filter(F.col("group") == group).toArrow()
            group_cells[group_masks["cell"].to_numpy()] = group_masks["mask"].to_numpy()
    fill_ratios = np.array(
        [
            (cells[lang_index // 8] >> lang_index % 8 & 1).mean()
            for lang_index in range(len(totals))
        ]
    )
    return LanguageFilters(
        [total.lang for total in totals], cells, fill_ratios ** len(_PROBE_SHIFTS)
    )


def with_language(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), computed from the full `text` alone, without a shuffle.

    A text that is null or has no letters is `UNDETERMINED` with score 0, as is every text if no language was learned.
    Ties go to the language with the most training text. Duplicate rows get the same prediction.
    """
    prediction = map_texts(filters.identify, "struct<lang_pred: string, score: double>")
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
