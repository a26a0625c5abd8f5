"""Compact document fingerprints using densified one-permutation b-bit MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash. An empty
bin is filled from the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Only the low bits of each bin are
stored, and the similarity estimate corrects for the resulting chance collisions (Li and König,
"b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    coalesce,
    format_string,
    greatest,
    lit,
    shiftrightunsigned,
    transform,
    zip_with,
)

from tallyglass.llm.batches import make_row_udf
from tallyglass.llm.shingles import iter_shingle_hashes

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with `bins` values of `bits` bits each, over shingles of `width` words."""

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill 64-bit words"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the MinHash signature of a text, packed into an array of 64-bit words.

        Identical texts get the same fingerprint. Nulls and texts without words all share one.
        """
        probe_times = _splitmix64(np.arange(self.bins**2, dtype=np.uint64)).reshape(
            self.bins, -1
        )
        sketch_udf = make_row_udf(
            partial(self._sketch, probe_times=probe_times), pa.list_(pa.int64())
        )
        return sketch_udf(coalesce(text, lit("")).cast("binary"))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = lit(
            np.uint64((2**64 - 1) // (2**self.bits - 1)).astype(np.int64).item()
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = [
                shiftrightunsigned(left_word.bitwiseXOR(right_word), n)
                for n in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        mismatches_if_disjoint = self.bins * (1 - 2.0**-self.bits)
        return greatest(1 - mismatches / mismatches_if_disjoint, lit(0.0))

    def _sketch(self, text: bytes, probe_times: np.ndarray) -> np.ndarray:
        min_hashes = np.full(self.bins, _EMPTY_BIN)
        for hashes in iter_shingle_hashes(text, self.width):
            np.minimum.at(
                min_hashes, ((hashes >> 32) * self.bins >> 32).astype(np.intp), hashes
            )

        filled_bins = np.flatnonzero(min_hashes != _EMPTY_BIN)
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
        if len(filled_bins) and len(empty_bins):
            source_bins = filled_bins[
                probe_times[np.ix_(empty_bins, filled_bins)].argmin(axis=1)
            ]
            # Rehash per bin so that a single low-bit collision is not copied to many bins.
            min_hashes[empty_bins] = _splitmix64(
                min_hashes[source_bins] + empty_bins.astype(np.uint64)
            )

        low_bits = (min_hashes & (2**self.bits - 1)).reshape(-1, 64 // self.bits)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(low_bits << shifts, axis=1).view(np.int64)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return array_join(
        transform(fingerprint, lambda word: format_string("%016x", word)), ""
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
