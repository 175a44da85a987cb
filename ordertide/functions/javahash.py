"""The producer's partition choice: ``abs(javaStringHash(value) % n)``.

Topic producers written in Java route a record by the 32-bit ``String.hashCode``
of a field: ``h = 31 * h + unit`` over the UTF-16 code units, wrapping at 32
bits, then the remainder (which takes the sign of ``h``) made non-negative.
Spark's ``hash()`` is Murmur3 and ``pmod`` differs for negative hashes, so
neither matches; this builds the same arithmetic from built-in expressions so it
stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(s) -> Column:
    """Signed 32-bit Java ``String.hashCode`` of a string column (null stays null)."""
    hexed = F.hex(F.encode(_col(s), "UTF-16BE"))
    units = F.floor(F.length(hexed) / 4).cast("int")
    idx = F.when(units > 0, F.sequence(F.lit(0), units - 1)).otherwise(
        F.array().cast("array<int>")
    )
    unsigned = F.aggregate(
        idx,
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substr(hexed, i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
            F.lit(_TWO_32),
        ),
    )
    signed = F.when(unsigned >= 2**31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(_col(s).isNotNull(), signed.cast("int"))


def java_partition(s, partitions: int) -> Column:
    """``abs(hash % partitions)`` with Java's truncating remainder; null for null input."""
    return F.abs(java_string_hash(s) % F.lit(partitions)).cast("int")
