"""Keyed-producer partition assignment as a Spark expression.

A keyed producer places a record by the 32-bit murmur2 hash of the key's
bytes (seed 0x9747b28c), made non-negative with ``& 0x7fffffff``, modulo the
partition count.  The hash is evaluated with higher-order functions over the
key's bytes, so it runs in the JVM without Python.  Arithmetic is done in
64-bit integers and masked to 32 bits after every step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the 32-bit murmur2 hash used by keyed producers.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MURMUR2_R = 24
MASK32 = 0xFFFFFFFF


def _u32(x: Column) -> Column:
    return x.bitwiseAND(F.lit(MASK32))


def _mul32(a: Column, b: int) -> Column:
    # a < 2**32 and b < 2**31, so the product fits in a signed 64-bit value.
    return _u32(a * F.lit(b))


def _byte(hexed: Column, i: Column) -> Column:
    """Unsigned byte i (0-based) of a binary given as hex text."""
    return F.conv(hexed.substr(i * 2 + 1, F.lit(2)), 16, 10).cast("bigint")


def murmur2(key: Column) -> Column:
    """32-bit murmur2 of the key's UTF-8 bytes, as an unsigned bigint."""
    data = key.cast("binary")
    hexed = F.hex(data)
    length = F.length(data).cast("bigint")
    nblocks = F.floor(length / 4).cast("int")

    def block(h, i):
        base = i * 4
        k = (_byte(hexed, base)
             + F.shiftleft(_byte(hexed, base + 1), 8)
             + F.shiftleft(_byte(hexed, base + 2), 16)
             + F.shiftleft(_byte(hexed, base + 3), 24))
        k = _mul32(k, MURMUR2_M)
        k = k.bitwiseXOR(F.shiftrightunsigned(k, MURMUR2_R))
        k = _mul32(k, MURMUR2_M)
        return _mul32(h, MURMUR2_M).bitwiseXOR(k)

    h0 = _u32(F.lit(MURMUR2_SEED).cast("bigint").bitwiseXOR(length))
    indexes = F.when(nblocks > 0, F.sequence(F.lit(0), nblocks - 1)).otherwise(
        F.array().cast("array<int>"))
    h = F.aggregate(indexes, h0, block)

    tail = length - nblocks * 4
    base = nblocks * 4
    t3 = F.when(tail >= 3, F.shiftleft(_byte(hexed, base + 2), 16)).otherwise(F.lit(0).cast("bigint"))
    t2 = F.when(tail >= 2, F.shiftleft(_byte(hexed, base + 1), 8)).otherwise(F.lit(0).cast("bigint"))
    t1 = F.when(tail >= 1, _byte(hexed, base)).otherwise(F.lit(0).cast("bigint"))
    h = F.when(tail >= 1, _mul32(h.bitwiseXOR(t3).bitwiseXOR(t2).bitwiseXOR(t1), MURMUR2_M)).otherwise(h)

    h = h.bitwiseXOR(F.shiftrightunsigned(h, 13))
    h = _mul32(h, MURMUR2_M)
    h = h.bitwiseXOR(F.shiftrightunsigned(h, 15))
    return h


def sink_partition(key: Column, partitions: int) -> Column:
    """Partition a keyed producer assigns to ``key`` among ``partitions``.

    Null keys have no hash; a producer may place them anywhere, and here they
    go to partition 0.
    """
    positive = murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF))
    return F.when(key.isNull(), F.lit(0)).otherwise(
        F.pmod(positive, F.lit(partitions))).cast("int")
