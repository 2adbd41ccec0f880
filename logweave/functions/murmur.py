"""Murmur2 key placement, as used by the log's default key partitioner.

The 32-bit hash is computed on 64-bit integers masked to 32 bits, so no step
can overflow: the largest product is below 2**63.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Murmur2 constants of the default key partitioner: seed, multiplier and
# the right shift used while mixing a 4-byte word.
SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995
SHIFT = 24
_MASK32 = 0xFFFFFFFF


def _mul(x: Column) -> Column:
    return (x * F.lit(MULTIPLIER)).bitwiseAND(F.lit(_MASK32))


def _xor_shift(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def _let(value: Column, body) -> Column:
    """``body`` of ``value`` with ``value`` evaluated once.

    Each mixing step uses its input more than once; binding it to a lambda
    variable keeps the expression linear in the number of steps instead of
    doubling it per step.
    """
    return F.transform(F.array(value), body)[0]


def murmur2(key: Column) -> Column:
    """Signed 32-bit Murmur2 of the UTF-8 bytes of a string column (null stays null)."""
    hexed = F.hex(F.encode(key, "UTF-8"))
    n = (F.length(hexed) / 2).cast("int")
    words = F.floor(n / 4).cast("int")

    def byte(idx: Column) -> Column:
        return F.conv(F.substring(hexed, idx * 2 + 1, 2), 16, 10).cast("bigint")

    def step(h: Column, i: Column) -> Column:
        base = i * 4
        k = (
            byte(base)
            + F.shiftleft(byte(base + 1), 8)
            + F.shiftleft(byte(base + 2), 16)
            + F.shiftleft(byte(base + 3), 24)
        )
        k = _let(_mul(k), lambda x: _mul(_xor_shift(x, SHIFT)))
        return _mul(h).bitwiseXOR(k)

    start = F.lit(SEED).cast("bigint").bitwiseXOR(n.cast("bigint"))
    indices = F.slice(F.sequence(F.lit(0), words), 1, words)
    h = F.aggregate(indices, start, step)

    tail = n % 4
    last = n - tail
    h = _let(h, lambda x: F.when(tail == 3, x.bitwiseXOR(F.shiftleft(byte(F.lit(0) + last + 2), 16))).otherwise(x))
    h = _let(h, lambda x: F.when(tail >= 2, x.bitwiseXOR(F.shiftleft(byte(F.lit(0) + last + 1), 8))).otherwise(x))
    h = _let(h, lambda x: F.when(tail >= 1, _mul(x.bitwiseXOR(byte(F.lit(0) + last)))).otherwise(x))

    h = _mul(_let(h, lambda x: _xor_shift(x, 13)))
    h = _let(h, lambda x: _xor_shift(x, 15))
    signed = _let(h, lambda x: F.when(x >= F.lit(2**31), x - F.lit(2**32)).otherwise(x))
    return F.when(key.isNotNull(), signed.cast("int"))


def kafka_partition(key: Column, num_partitions: int) -> Column:
    """Target partition of a string key: (murmur2 & 0x7fffffff) mod n."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(num_partitions)).cast("int")
