"""Z-order space-filling curve: a single sort key that preserves locality across multiple columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import bit_get, lit, shiftleft

LONG_BITS = 63


def z_order(coordinates: Sequence[Column | str], bits: int) -> Column:
    """Interleave the lowest ``bits`` of integer coordinates. At each bit, the first coordinate is most significant."""
    if not 0 < bits * len(coordinates) <= LONG_BITS:
        raise ValueError(
            f"{len(coordinates)} coordinates of {bits} bits do not make a 64-bit key"
        )
    shifted_bits = [
        shiftleft(
            bit_get(coordinate, lit(bit)).cast("long"), bit * len(coordinates) + offset
        )
        for offset, coordinate in enumerate(reversed(coordinates))
        for bit in range(bits)
    ]
    return reduce(lambda acc, shifted_bit: acc.bitwiseOR(shifted_bit), shifted_bits)
