"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two generative models give the probability that a target document and a raw document contain each hashed n-gram. A
document's importance weight is their likelihood ratio over its distinct n-grams. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.

The features are word n-grams, which capture content, and word shape n-grams, which capture style:
"Sale!!" has the shape "Aa!!". No text is shuffled, and the models have a fixed size.
"""

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.frames import join_lookup
from stallwatch.llm.words import (
    TokenizedTexts,
    to_code_points,
    classify_code_points,
    distinct,
    hash_ngrams,
    map_texts,
    batch_slices,
    sanitize_text,
    splitmix64,
    hash_strings,
)
from stallwatch.workspace import materialize

# Unigrams get their own buckets, so collisions with the far more numerous bigrams can't mask a discriminative word.
_UNIGRAM_BUCKETS = 1 << 20
_BIGRAM_BUCKETS = 1 << 18
_SHAPE_BUCKETS = 1 << 15
_WORD_BUCKETS = _UNIGRAM_BUCKETS + _BIGRAM_BUCKETS
_TOTAL_BUCKETS = _WORD_BUCKETS + _SHAPE_BUCKETS
_SHAPE_CLASSES = {"Lu": "A", "Lt": "A", "Nd": "0"} | dict.fromkeys(
    ("Ll", "Lm", "Lo", "Mn", "Mc"), "a"
)
_PUNCTUATION = string.punctuation + "‘’“”«»…¿¡"
_ROLES = ("raw", "target", "rejected")

# A word n-gram is discriminative if its expected target count is at least 5 and the actual is under a quarter of that.
_TELLING_RATIO, _TELLING_SHARE = 0.25, 5
# A long text hits many buckets by chance, so it is scored in chunks of this many words with 50% overlap.
_WORDS_PER_CHUNK = 1000
# Sampling keys are fixed-point numbers, so the k-th largest can be found by radix selection.
_KEY_UNIT = 1 << 32
_KEY_BITS = 60
_DIGIT_BITS = 15


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing each run of uppercase letters, other letters or digits into one character."""
    code_points, word_ids = to_code_points(vocabulary)
    symbols = classify_code_points(
        code_points,
        lambda character: ord(
            _SHAPE_CLASSES.get(unicodedata.category(character), character)
        ),
    )
    continues_run = (np.diff(symbols, prepend=-1) == 0) & (
        np.diff(word_ids, prepend=-1) == 0
    )
    keep_mask = ~(continues_run & np.isin(symbols, list(b"Aa0"), kind="sort"))
    symbols = symbols[keep_mask]
    word_starts = np.flatnonzero(np.diff(word_ids[keep_mask], prepend=-1))
    positions = np.arange(len(symbols)) - word_starts[word_ids[keep_mask]]
    return np.add.reduceat(splitmix64((positions << 32) + symbols), word_starts)


def _hash_words(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized word hash and the shape hash of each token, in order."""
    word_hashes = hash_strings(
        pc.utf8_lower(pc.utf8_trim(tokens.vocabulary, _PUNCTUATION))
    )[tokens.ids]

    # The shape hash also encodes the word's consecutive repeat count on a log scale.
    positions = np.arange(len(tokens.ids))
    is_run_start = (np.diff(tokens.ids, prepend=-1) != 0) | (
        np.diff(tokens.rows, prepend=-1) != 0
    )
    repeat_bins = np.frexp(positions - np.maximum.accumulate(positions * is_run_start))[
        1
    ].astype(np.uint64)
    return word_hashes, splitmix64(
        _hash_word_shapes(tokens.vocabulary)[tokens.ids] + repeat_bins
    )


def _ngram_buckets(
    word_hashes: np.ndarray, shape_hashes: np.ndarray, word_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, bucket) pairs of the word 1- and 2-grams and the shape 1- to 3-grams."""
    feature_specs = [
        (word_hashes, [1], 0, _UNIGRAM_BUCKETS),
        (word_hashes, [2], _UNIGRAM_BUCKETS, _BIGRAM_BUCKETS),
        (shape_hashes, [1, 2, 3], _WORD_BUCKETS, _SHAPE_BUCKETS),
    ]
    packed_pairs = []
    for hashes, lengths, offset, num_buckets in feature_specs:
        for length in lengths:
            ngrams, rows = hash_ngrams(hashes, word_rows, length)
            packed_pairs.append(
                (rows << 32) + offset + (ngrams & (num_buckets - 1)).view(np.int64)
            )
    packed_pairs = distinct(np.concatenate(packed_pairs))
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _split_into_chunks(
    word_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk count per text, and the chunk ID and `TokenizedTexts` position of every word in every chunk.

    Each text has at least one chunk. The last is aligned to the end of the text, so it is as long as the others.
    """
    stride = _WORDS_PER_CHUNK // 2
    last_starts = np.maximum(word_counts - _WORDS_PER_CHUNK, 0)
    chunk_counts = -(-last_starts // stride) + 1
    rows = np.arange(len(chunk_counts)).repeat(chunk_counts)
    index_in_text = np.arange(len(rows)) - (chunk_counts.cumsum() - chunk_counts)[rows]
    starts = (word_counts.cumsum() - word_counts)[rows] + np.minimum(
        index_in_text * stride, last_starts[rows]
    )
    lengths = np.minimum(word_counts, _WORDS_PER_CHUNK)[rows]
    chunk_ids = np.arange(len(rows)).repeat(lengths)
    return (
        chunk_counts,
        chunk_ids,
        np.arange(len(chunk_ids)) + (starts - (lengths.cumsum() - lengths))[chunk_ids],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's document frequencies by role and bucket. An extra final bucket counts all documents."""
    counts = np.zeros((len(_ROLES), _TOTAL_BUCKETS + 1), np.int64)
    for batch in batches:
        for row_slice in batch_slices(batch["text"]):
            tokens = TokenizedTexts(batch["text"][row_slice])
            rows, buckets = _ngram_buckets(*_hash_words(tokens), tokens.rows)
            for role_counts, role in zip(counts, _ROLES):
                has_role = batch[role][row_slice].to_numpy(zero_copy_only=False)
                np.add.at(role_counts, buckets[has_role[rows]], 1)
                role_counts[_TOTAL_BUCKETS] += has_role.sum()
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_buckets, *(role_counts[seen_buckets] for role_counts in counts)],
        ["bucket", *_ROLES],
    )


@dataclass(frozen=True)
class LogRatios:
    """Target-to-raw log-likelihood ratios (`by_bucket`) and the upper bound on a true log weight (`ceiling`).

    If a fraction s of the raw texts is target-like, no text can be more than 1 / s times as likely in the target.
    Sums over n-grams exceed that bound because they count correlated evidence repeatedly. The unigram sum and the sum
    of the other features are therefore capped separately, so good style can't offset a discriminative word. It can
    still offset bigrams, which are so numerous that a clean text collides with some bad bigram's bucket by chance.

    Each chunk of a long text is scored independently in this way, and the text gets the harmonic mean of the chunk
    weights, which is dominated by the lowest. Its log is at most log(n) above that of the worst of n chunks, which
    corrects for n chances to score low by accident. A text that scores low throughout gets no such correction.
    """

    by_bucket: np.ndarray
    ceiling: float = np.inf

    def log_weight(self) -> Column:
        """Return the log importance weight of the `text` column."""
        return map_texts(self._weigh, "double")

    def _weigh(self, texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts(texts)
        chunk_counts, chunk_ids, positions = _split_into_chunks(tokens.counts)
        rows, buckets = _ngram_buckets(
            *(hashes[positions] for hashes in _hash_words(tokens)), chunk_ids
        )
        sums = np.bincount(
            2 * rows + (buckets < _UNIGRAM_BUCKETS),
            self.by_bucket[buckets],
            2 * chunk_counts.sum(),
        )
        log_weights = np.minimum(sums.reshape(-1, 2), self.ceiling).sum(axis=1)

        chunk_offsets = chunk_counts.cumsum() - chunk_counts
        min_log_weights = np.minimum.reduceat(log_weights, chunk_offsets)
        sum_exp = np.add.reduceat(
            np.exp(min_log_weights.repeat(chunk_counts) - log_weights), chunk_offsets
        )
        return pa.array(min_log_weights + np.log(chunk_counts / sum_exp), pa.float64())


def _fit_from_roles(texts_df: DataFrame, **role_predicates: str) -> LogRatios:
    doc_freqs = (
        texts_df.select(
            sanitize_text("text").alias("text"),
            *(F.expr(role_predicates[role]).alias(role) for role in _ROLES),
        )
        .mapInArrow(
            _count_document_frequencies,
            ", ".join(f"{name} bigint" for name in ("bucket", *_ROLES)),
        )
        .groupBy("bucket")
        .agg(*(F.sum(role).alias(role) for role in _ROLES))
        .toArrow()
    )
    counts = np.zeros((len(_ROLES), _TOTAL_BUCKETS + 1))
    counts[:, doc_freqs["bucket"].to_numpy()] = [
        doc_freqs[role].to_numpy() for role in _ROLES
    ]
    (raw_freqs, target_freqs, rejected_freqs), (num_raw, num_target, num_rejected) = (
        counts[:, :_TOTAL_BUCKETS],
        counts[:, _TOTAL_BUCKETS],
    )

    # Smooth the target model towards the raw model so that rare n-grams have little effect.
    log_ratios = np.log(
        (target_freqs + 1) / (raw_freqs * num_target / max(num_raw, 1) + 1)
    )
    if num_rejected:
        expected_freqs = (
            (target_freqs + rejected_freqs) * num_target / (num_target + num_rejected)
        )
        is_discriminative = (expected_freqs >= _TELLING_SHARE) & (
            target_freqs < _TELLING_RATIO * expected_freqs
        )
        log_ratios[:_WORD_BUCKETS] *= is_discriminative[:_WORD_BUCKETS]
    return LogRatios(
        log_ratios.astype(np.float32),
        np.log1p(num_rejected / num_target) if num_rejected and num_target else np.inf,
    )


def fit_log_ratios(raw_df: DataFrame, target_df: DataFrame) -> LogRatios:
    """Fit target-to-raw log ratios on all texts in both DataFrames. They are 0 if `target_df` is empty."""
    texts_df = raw_df.select("text", F.lit(False).alias("wanted")).union(
        target_df.select("text", F.lit(True))
    )
    return _fit_from_roles(
        texts_df, raw="NOT wanted", target="wanted", rejected="false"
    )


def _gumbel_key(log_weight: Column, seed: int) -> Column:
    """Return the log weight plus Gumbel noise as a positive integer. Hashed noise keeps task retries deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    return ((log_weight - F.log(-F.log(uniform))) * _KEY_UNIT).cast("bigint") + 2 ** (
        _KEY_BITS - 1
    )


def _find_kth_largest_key(keys_df: DataFrame, k: int) -> int:
    """Radix-select the k-th largest `draw_key`. Return a value above all keys for k = 0, or 0 if there are too few."""
    if k <= 0:
        return 2**_KEY_BITS
    prefix = 0
    for shift in reversed(range(0, _KEY_BITS, _DIGIT_BITS)):
        candidates_df = keys_df.filter(
            F.shiftright("draw_key", shift + _DIGIT_BITS) == prefix
        )
        for prefix, count in sorted(
            candidates_df.groupBy(F.shiftright("draw_key", shift)).count().collect()
        )[::-1]:
            if k <= count:
                break
            k -= count
        else:
            return 0
    return prefix


def _compute_sampling_keys(
    docs_df: DataFrame, log_ratios: LogRatios, seed: int
) -> DataFrame:
    weighted_df = docs_df.withColumn("log_weight", log_ratios.log_weight())
    return materialize(
        weighted_df.withColumn("draw_key", _gumbel_key(F.col("log_weight"), seed)).drop(
            "text"
        )
    )


@dataclass(frozen=True)
class Selection:
    """A resampling result. Null or empty texts have log weight 0; duplicate rows are kept or dropped together."""

    log_ratios: LogRatios
    seed: int
    draws: DataFrame
    lowest_key: int

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `log_weight` and the `kept` flag for each input row."""
        return self.draws.select(
            "doc_id", "log_weight", (F.col("draw_key") >= self.lowest_key).alias("kept")
        )

    def kept(self, docs_df: DataFrame) -> DataFrame:
        """Filter `docs_df` to the sampled rows. Weights are recomputed to avoid shuffling the texts."""
        return docs_df.filter(
            _gumbel_key(self.log_ratios.log_weight(), self.seed) >= self.lowest_key
        )


def resample(
    docs_df: DataFrame, log_ratios: LogRatios, k: int, seed: int = 0
) -> Selection:
    """Sample `k` documents, or all if there are fewer. Duplicates of the last sampled document are included too."""
    keys_df = _compute_sampling_keys(docs_df.select("doc_id", "text"), log_ratios, seed)
    return Selection(log_ratios, seed, keys_df, _find_kth_largest_key(keys_df, k))


def _find_best_threshold(keys_df: DataFrame, false_negative_cost: float) -> float:
    """Return the lowest-cost threshold between good and bad labelled documents, midway between two log weights."""
    gain = F.sum(F.when(F.col("good"), -float(false_negative_cost)).otherwise(1.0))
    bins = sorted(
        keys_df.filter("good IS NOT NULL")
        .groupBy(F.round("log_weight"))
        .agg(gain)
        .collect()
    )
    split_index = np.cumsum([0, *(gain for _, gain in bins[:-1])]).argmax()
    has_good = any(gain < 0 for _, gain in bins)
    return (
        (bins[split_index - 1][0] + bins[split_index][0]) / 2
        if split_index and has_good
        else float("-inf")
    )


def select_by_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labels: int = 200_000,
    false_negative_cost: float = 3.0,
    seed: int = 0,
) -> Selection:
    """Sample from `docs_df` as many documents as resemble those marked good in `labels_df` (`doc_id`, `good`).

    The target is the good documents in a deterministic sample of at most `max_labels` labels; the raw model uses all
    documents. Non-discriminative word n-grams get a ratio of 1, so a text isn't penalized for its topic. k is the
    number of documents above the log weight threshold that best separates the labelled ones, where dropping a good
    document costs `false_negative_cost` times as much as keeping a bad one.

    Labels with a null are ignored, and conflicting labels count as bad. Unless both classes occur, all rows are kept.
    """
    deduped_labels_df = (
        labels_df.select("doc_id", "good")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
    )
    sample_df = materialize(
        deduped_labels_df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_labels
        )
    )
    labelled_df = join_lookup(
        docs_df.select("doc_id", "text"), F.broadcast(sample_df), doc_id=F.col("doc_id")
    )
    log_ratios = _fit_from_roles(
        labelled_df, raw="true", target="good IS TRUE", rejected="good IS FALSE"
    )
    keys_df = _compute_sampling_keys(labelled_df, log_ratios, seed)
    k = keys_df.filter(
        F.col("log_weight") >= _find_best_threshold(keys_df, false_negative_cost)
    ).count()
    return Selection(log_ratios, seed, keys_df, _find_kth_largest_key(keys_df, k))
