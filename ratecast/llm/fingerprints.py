"""Document fingerprints using one-permutation b-bit MinHash, implemented with Spark built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ratecast.functions.binding import let
from ratecast.llm.frames import clean_text

_HASH_BITS = 62
_QUICK_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Packs the low ``bits`` bits of the minimum shingle hash in each of ``bins`` bins into a hexadecimal string.

    A shingle is ``shingle_words`` consecutive lowercased, whitespace-delimited words. A shorter text forms a single
    shingle, even if it has no words, so null, empty and blank texts share a fingerprint dissimilar to all others.
    """

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 32
        ):
            raise ValueError(
                "bins must be a power of two, bits one up to 16, and their product at least 32"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text. The result is never null."""
        return let(self.signature(text), self._pack)

    def signature(self, text: Column) -> Column:
        """Return the MinHash signature: one full hash per bin, before b-bit truncation."""
        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
        return let(self._bin_minima(let(words, self._shingle_hashes)), self._densify)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null.

        The estimate corrects for collisions: different minima share their low bits with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def count_mismatches(start: Column) -> Column:
            lhs, rhs = (
                conv(substring(side, start, lit(8)), 16, 10).cast("bigint")
                for side in (left, right)
            )
            return let(
                lhs.bitwiseXOR(rhs),
                lambda xor: bit_count(self._fold(xor).bitwiseAND(low_bit_mask)),
            )

        starts = sequence(lit(1), lit(self.bins * self.bits // 4), lit(8))
        n_mismatches = aggregate(
            starts, lit(0), lambda acc, start: acc + count_mismatches(start)
        )
        similarity = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(
            left.isNotNull() & right.isNotNull(), greatest(similarity, lit(0.0))
        )

    @property
    def _bin_shift(self) -> int:
        return _HASH_BITS - self.bins.bit_length() + 1

    def _shingle_hashes(self, words: Column) -> Column:
        """Hash each shingle to an odd value whose high bits are its bin index."""

        def hash_shingle(start: Column) -> Column:
            # Avoid ``slice``: inside a lambda, it would copy the whole word array for every shingle.
            shingle = (get(words, start + shift) for shift in range(self.shingle_words))
            return shiftrightunsigned(xxhash64(*shingle), 64 - _HASH_BITS).bitwiseOR(1)

        last_start = greatest(size(words) - self.shingle_words, lit(0))
        return transform(sequence(lit(0), last_start), hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        Bin edges are even and hashes are odd. Sorted together, each minimum directly follows its bin's lower edge.
        """
        edges = sequence(lit(0), lit(1 << _HASH_BITS), lit(1 << self._bin_shift))

        def get_edge_successors(sorted_values: Column) -> Column:
            return F.filter(
                sorted_values, lambda _, i: get(sorted_values, i - 1).bitwiseAND(1) == 0
            )

        successors = let(sort_array(concat(edges, hashes)), get_edge_successors)
        return transform(
            successors, lambda value: when(value.bitwiseAND(1) == 1, value)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill empty bins using optimal densification (Shrivastava, 2017).

        Each empty bin copies the first non-empty bin in its own random probe sequence. Unbounded probing is
        equivalent to taking the first non-empty bin in a random permutation of all bins, so after ``_QUICK_PROBES``
        misses that bin is selected directly, which guarantees termination.
        """

        def fill_empty_bins(non_empty: Column) -> Column:
            def fill_bin(bin_min: Column, bin_idx: Column) -> Column:
                def rank(value: Column) -> Column:
                    return xxhash64(
                        bin_idx, lit(_QUICK_PROBES), shiftright(value, self._bin_shift)
                    )

                probes = (
                    xxhash64(bin_idx, lit(i)).bitwiseAND(self.bins - 1)
                    for i in range(_QUICK_PROBES)
                )
                fallback = array_min(
                    transform(
                        non_empty,
                        lambda value: struct(rank(value), value.alias("value")),
                    )
                )
                return coalesce(
                    bin_min,
                    *(get(minima, probe.cast("int")) for probe in probes),
                    fallback["value"],
                )

            return transform(minima, fill_bin)

        return let(F.filter(minima, lambda value: value.isNotNull()), fill_empty_bins)

    def _pack(self, signature: Column) -> Column:
        bins_per_word = 32 // self.bits

        def pack_word(start: Column) -> Column:
            low_bits = (
                shiftright(signature[start + i], 1).bitwiseAND(2**self.bits - 1)
                for i in range(bins_per_word)
            )
            return lpad(
                F.hex(
                    reduce(
                        lambda acc, x: shiftleft(acc, self.bits).bitwiseOR(x), low_bits
                    )
                ),
                8,
                "0",
            )

        return lower(
            array_join(
                transform(
                    sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)), pack_word
                ),
                "",
            )
        )

    def _fold(self, word: Column) -> Column:
        """OR the bits of each packed value into its lowest bit."""
        return reduce(
            lambda acc, shift: acc.bitwiseOR(shiftright(word, shift)),
            range(1, self.bits),
            word,
        )


DEFAULT_FINGERPRINTER = Fingerprinter()


def add_fingerprints(
    documents: DataFrame,
    fingerprinter: Fingerprinter = DEFAULT_FINGERPRINTER,
    *,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column named ``output``, without a shuffle. Identical texts get identical fingerprints."""
    return documents.withColumn(output, fingerprinter.fingerprint(clean_text(text)))
