"""Word shingle sets for texts, and partition signatures that any two similar sets are guaranteed to overlap on."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch.llm.words import (
    TokenizedTexts,
    to_list_array,
    distinct,
    to_int64_list_array,
    hash_ngrams,
    map_texts,
    hash_strings,
)

_SPLITS_TYPE = "array<struct<slack: int, signatures: array<bigint>>>"
# Extra parts on top of the margin: small sets have empty parts by chance, and those match across unrelated sets.
_SPARE_PARTS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    ASCII letters are lowercased. A text shorter than `words` yields a single shingle, and one with no words yields none.
    Shingles are compared by their 64-bit hashes, which also define the global sort order of every set.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = TokenizedTexts(pc.ascii_lower(texts))
        word_hashes = hash_strings(tokens.vocabulary)[tokens.ids]
        ngram_hashes, row_indices = hash_ngrams(word_hashes, tokens.rows, self.words)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).tolist()
        shingle_sets = [ngram_hashes[start:end] for start, end in pairwise(offsets)]
        for row in np.flatnonzero((tokens.counts > 0) & (tokens.counts < self.words)):
            row_slice = slice(*np.searchsorted(tokens.rows, [row, row + 1]))
            shingle_sets[row] = hash_ngrams(
                word_hashes[row_slice], tokens.rows[row_slice], tokens.counts[row]
            )[0]
        return [distinct(shingles.view(np.int64)) for shingles in shingle_sets]

    def _splits(self, shingle_sets: list[np.ndarray], margin: float) -> pa.Array:
        """Hash-partition each set's shingles and sum each part into a signature.

        Matching sets differ in at most `slack` shingles, so all their remaining parts are equal. The number of parts is
        the power of two that covers `margin` times the slack of the smaller set in a pair, so each set is also split
        with the part counts of its smallest possible matches.
        """
        numerator, denominator = self.ratio.as_integer_ratio()

        def get_slack(size: int) -> int:
            return size * (denominator - numerator) // numerator

        def get_partition_bits(size: int) -> int:
            return (math.ceil(margin * get_slack(size)) + _SPARE_PARTS - 1).bit_length()

        slacks, signatures, split_counts = [], [], []
        for shingles in shingle_sets:
            size = len(shingles)
            levels = (
                range(
                    get_partition_bits(
                        (size * numerator + denominator - 1) // denominator
                    ),
                    get_partition_bits(size) + 1,
                )
                if size
                else ()
            )
            for num_parts in (2**level for level in levels):
                part_sums = np.arange(num_parts, 2 * num_parts, dtype=np.int64)
                np.add.at(part_sums, shingles & (num_parts - 1), shingles)
                signatures.append(part_sums)
                slacks.append(
                    min(get_slack(size), int((num_parts - _SPARE_PARTS) / margin))
                )
            split_counts.append(len(levels))
        splits = [pa.array(slacks, pa.int32()), to_int64_list_array(signatures)]
        return to_list_array(
            pa.StructArray.from_arrays(splits, ["slack", "signatures"]), split_counts
        )

    def shingles(self) -> Column:
        """Return the sorted, distinct shingle hashes of the `text` column."""
        return map_texts(
            lambda texts: to_int64_list_array(self._sets(texts)), "array<bigint>"
        )

    def shingle_count(self) -> Column:
        """Return the number of distinct shingles in the `text` column."""
        return map_texts(
            lambda texts: pa.array(map(len, self._sets(texts)), pa.int64()), "bigint"
        )

    def splits_of_text(self, margin: float) -> Column:
        """Return the `slack` and `signatures` for each split of the `text` column's shingle set."""
        return map_texts(
            lambda texts: self._splits(self._sets(texts), margin), _SPLITS_TYPE
        )

    def splits_of_set(self, shingles_col: str, margin: float) -> Column:
        """Return the same result as `splits_of_text` from a column of precomputed shingle sets."""

        def compute_splits(shingle_sets: pa.Array) -> pa.Array:
            return self._splits(shingle_sets.to_numpy(zero_copy_only=False), margin)

        return F.arrow_udf(compute_splits, _SPLITS_TYPE)(shingles_col)
