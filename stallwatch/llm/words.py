"""Vectorized word and n-gram helpers for Arrow batches of text. A word is a run of anything but ASCII whitespace."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD = WORD_CHARACTER + "+"

# Array operations need tens of bytes of memory per byte of text, so batches are processed in slices of about this size.
_BATCH_BYTES = 2 << 20


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs: null becomes an empty string and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def batch_slices(texts: pa.Array, target_bytes: int = _BATCH_BYTES) -> Iterator[slice]:
    """Split a batch into consecutive slices of whole texts, each at most `target_bytes` excluding its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(offsets))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` as an Arrow UDF to slices of texts cleaned by `sanitize_text`. It must return one value per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, result_type)(sanitize_text(text))


class TokenizedTexts:
    """Dictionary-encoded words of a batch, in order: `ids` index into `vocabulary`, and `rows` into the texts."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_non_empty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, which holds one count per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.rows, np.asarray(values, np.float64)[self.ids], len(self.counts)
        ).astype(np.int64)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings in order, and the row index of each code point."""
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.string()), [len(strings)]), ""
    )[0].as_py()
    row_indices = np.arange(len(strings)).repeat(pc.utf8_length(strings).to_numpy())
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), row_indices


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of each code point, calling `classify` once per distinct character."""
    classes = np.bincount(code_points)
    distinct_points = np.flatnonzero(classes)
    classes[distinct_points] = [classify(chr(point)) for point in distinct_points]
    return classes[code_points]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread integers evenly over 64 bits using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ values >> 31


def hash_ngrams(
    hashes: np.ndarray, row_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every n-gram of hashed items that does not cross a row boundary."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, ngram_size):
        ngram_hashes = splitmix64(ngram_hashes) + hashes[offset : offset + count]
    within_row = row_indices[:count] == row_indices[ngram_size - 1 :]
    return ngram_hashes[within_row], row_indices[:count][within_row]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hash-based `np.unique` when most values are distinct."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def to_int64_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert arrays of 64-bit integers to an `array<bigint>` column."""
    return to_list_array(
        np.concatenate([np.empty(0, np.int64), *arrays]), list(map(len, arrays))
    )
