"""Tokenization, shingling and MinHash signatures for a listing's full text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.functions import kernels

# Bits kept per value in a compact signature. Different values collide with probability 1/256.
COMPACT_BITS = 8


def listing_words() -> Column:
    """Tokenize the lowercased `title` and `description` into runs of a-z and 0-9."""
    return F.expr(
        "array_remove(split(lower(concat(title, ' ', description)), '[^a-z0-9]+'), '')"
    )


def _map_shingles(words: Column, combine: Callable[..., Column]) -> Column:
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words) - rules.SHINGLE_WORDS, F.lit(0))
    )

    def build_shingle(start: Column) -> Column:
        return combine(
            F.get(words, start),
            *(F.get(words, start + offset) for offset in range(1, rules.SHINGLE_WORDS))
        )

    return F.array_distinct(F.transform(starts, build_shingle))


def shingles(words: Column) -> Column:
    """Return the distinct word trigrams; a shorter text yields one shingle. `words` should be a precomputed column."""
    return _map_shingles(words, lambda *trigram: F.concat_ws(" ", *trigram))


def shingle_hashes(words: Column) -> Column:
    """Return `shingles` as 64-bit hashes, which are cheaper to shuffle and compare."""
    return _map_shingles(words, F.xxhash64)


def signature(hashes: Column) -> Column:
    """Compute the MinHash signature of a non-empty set of hashes (Broder, 1997)."""
    return F.arrow_udf(
        kernels.make_minhash_kernel(rules.SIGNATURE_SIZE), "array<bigint>"
    )(hashes)


def band_keys(minhash: Column) -> Column:
    """Hash each band of a signature into an LSH key. Similar texts are likely to share at least one key."""
    band_size = rules.SIGNATURE_SIZE // rules.SIGNATURE_BANDS
    starts = F.sequence(F.lit(1), F.lit(rules.SIGNATURE_SIZE), F.lit(band_size))
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(minhash, start, band_size))
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    return (
        F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False))
        / rules.SIGNATURE_SIZE
    )


def compact_signature(minhash: Column) -> Column:
    """Compress a signature using b-bit MinHash (Li and König, 2010), with one 64-bit word per retained bit."""
    return F.arrow_udf(
        kernels.make_bit_slice_kernel(rules.SIGNATURE_SIZE, COMPACT_BITS),
        "array<bigint>",
    )(minhash)


def estimate_jaccard_compact(left: Column, right: Column) -> Column:
    """Compute `estimate_jaccard` for two compact signatures, using only a few bitwise operations."""
    diff_bits = F.lit(0)
    for bit in range(COMPACT_BITS):
        diff_bits = diff_bits.bitwiseOR(left[bit].bitwiseXOR(right[bit]))
    return 1 - F.bit_count(diff_bits) / rules.SIGNATURE_SIZE
