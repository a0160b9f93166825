"""Heuristic quality rules, with per-document results stored in a ledger table.

The texts are scanned once. The ledger holds each document's metrics and a bitmask of the rules it fails. A policy is
a mask over those bits, so evaluating another policy or running a per-rule ablation reads only the ledger.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.words import (
    WORD_CHARACTER,
    TokenizedTexts,
    distinct,
    hash_ngrams,
    map_texts,
    splitmix64,
)

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of five that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words with a capital and no small letter",
}

# Failure condition for each rule. A rule's position is its bit index in stored ledgers, so append new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 60 * n_words",
}

_PHRASE_LENGTH = 5


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def failures(self) -> Column:
        """Return `failed_rules` masked to this policy's rules."""
        return F.col("failed_rules").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # Salt each word's hash with its row index so that n-grams from different texts don't match.
    ngram_hashes, row_indices = hash_ngrams(
        splitmix64((words.rows << 32) + words.ids + 1), words.rows, _PHRASE_LENGTH
    )
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = np.asarray(
        pc.is_in(
            ngram_hashes,
            pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
        )
    )
    starts = np.flatnonzero(
        words.rows[: 1 - _PHRASE_LENGTH] == words.rows[_PHRASE_LENGTH - 1 :]
    )[is_repeated]
    # Count a repeated n-gram's words only up to the start of the next one, to avoid double-counting overlaps.
    covered_words = np.minimum(np.diff(starts, append=len(words.ids)), _PHRASE_LENGTH)
    return np.bincount(
        row_indices[is_repeated], covered_words, len(words.counts)
    ).astype(np.int64)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and distinct counts of lines that contain a word."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_CHARACTER)
    row_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (row_indices, distinct((row_indices << 32) + line_ids) >> 32)
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    line_counts, distinct_line_counts = _count_lines(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"^\P{Ll}*\p{Lu}\P{Ll}*$")
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in MEASUREMENTS], list(MEASUREMENTS)
    )


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write each row's `doc_id`, full-text `MEASUREMENTS` and `failed_rules` to a new table, and return that table.

    Null text is treated as empty: all metrics are 0 and it fails `too_short`. A value exactly at a threshold passes.
    Duplicate rows and rows with null ids are preserved. No shuffle is required.
    """
    metrics_struct = map_texts(
        _measure_texts,
        f"struct<{', '.join(f'{name}: bigint' for name in MEASUREMENTS)}>",
    )
    failure_bits = (
        F.shiftleft(F.expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    metrics = docs.select("doc_id", metrics_struct.alias("measured")).select(
        "doc_id", "measured.*"
    )
    ledger = metrics.withColumn("failed_rules", sum(failure_bits))
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add a `kept` flag for whether each document passes the policy, along with the `policy_version`."""
    return ledger.withColumns(
        {"kept": policy.failures() == 0, "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Report whether each `rule` is `in_policy`, how many documents fail it, and how many are kept with and without it.

    The ledger is first aggregated to one count per distinct bitmask. An empty ledger gives zero counts.
    """

    def count_documents(fail_mask: int, pass_mask: int) -> Column:
        matches_masks = (
            F.col("failed_rules").bitwiseAND(fail_mask | pass_mask) == fail_mask
        )
        return F.zeroifnull(F.sum(F.when(matches_masks, F.col("count"))))

    rule_stats = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("in_policy"),
            count_documents(1 << bit, 0).alias("failing"),
            count_documents(0, policy.mask | 1 << bit).alias("kept_with"),
            count_documents(0, policy.mask & ~(1 << bit)).alias("kept_without"),
        )
        for bit, rule in enumerate(RULES)
    ]
    return (
        ledger.groupBy("failed_rules")
        .count()
        .agg(F.array(*rule_stats).alias("reports"))
        .select(F.inline("reports"))
    )
