"""Functions for comparing 64-bit perceptual hashes of photos."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer that has exactly `bits` set."""
    mask = sum(1 << bit for bit in bits)
    return mask - (1 << 64) if mask >> 63 else mask


QUARTER_MASKS = tuple(bit_mask(range(start, start + 16)) for start in range(0, 64, 16))


def refined_quarter_masks(max_distance: int) -> tuple[int, ...]:
    """Return masks such that two hashes that share a quarter and are within `max_distance` match under at least one.

    Each mask combines a quarter with one of `max_distance` + 1 disjoint parts of the remaining bits. By the pigeonhole
    principle, those parts can't all differ.
    """
    num_parts = max_distance + 1
    remaining_bits = {
        quarter: [bit for bit in range(64) if not quarter >> bit & 1]
        for quarter in QUARTER_MASKS
    }
    return tuple(
        quarter | bit_mask(bits[part::num_parts])
        for quarter, bits in remaining_bits.items()
        for part in range(num_parts)
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two hashes differ."""
    return F.bit_count(left.bitwiseXOR(right))


def equal_under_any_mask(left: Column, right: Column, masks: Iterable[int]) -> Column:
    """Return whether two hashes are equal after applying at least one of `masks`."""
    diff_bits = left.bitwiseXOR(right)
    return F.lit(0).isin(*(diff_bits.bitwiseAND(mask) for mask in masks))


def share_quarter(left: Column, right: Column) -> Column:
    """Return whether two hashes are equal in at least one of their four aligned 16-bit quarters."""
    return equal_under_any_mask(left, right, QUARTER_MASKS)
