"""Column expressions for lowercase DNA sequences and their 2-bit packed encoding.

A packed k-mer encodes its bases as a base-4 integer, so packed k-mers of equal length sort in
the same order as their strings. They are cheaper than strings to hash, sort and shuffle.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    get,
    lit,
    reverse,
    shiftright,
    split,
    translate,
)

from merloom.functions.bits import low_bits

BASES = "acgt"
NON_BASE_PATTERN = f"[^{BASES}]"

# Maximum number of bases that fit in a non-negative bigint.
MAX_PACKED_BASES = 31


def is_valid_dna(sequence: Column) -> Column:
    """Check whether ``sequence`` is non-empty and contains only a, c, g and t."""
    return (sequence != "") & ~sequence.rlike(NON_BASE_PATTERN)


def reverse_complement(sequence: Column) -> Column:
    """Return the reverse complement of a DNA sequence."""
    return reverse(translate(sequence, BASES, BASES[::-1]))


def pack(kmer: Column) -> Column:
    """Encode a k-mer of up to ``MAX_PACKED_BASES`` valid bases as a bigint."""
    return conv(translate(kmer, BASES, "0123"), 4, 10).cast("bigint")


def unpack(code: Column, k: int) -> Column:
    """Decode a packed k-mer to a string, using a lookup table for three bases at a time."""
    parts = []
    for start in range(0, k, 3):
        width = min(3, k - start)
        lookup_csv = ",".join(map("".join, product(BASES, repeat=width)))
        index = low_bits(shiftright(code, 2 * (k - start - width)), 2 * width)
        parts.append(get(split(lit(lookup_csv), ","), index.cast("int")))
    return concat(*parts)


def canonical_codes(k: int) -> list[int]:
    """Return all canonical packed k-mers (<= their reverse complement) in ascending order."""
    return [
        code
        for code, base_codes in enumerate(product(range(4), repeat=k))
        if base_codes <= tuple(3 - base_code for base_code in reversed(base_codes))
    ]
