"""Hash expressions evaluated inside the JVM (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def polynomial_slot(text: Column, base: int, bits: int) -> Column:
    """Low ``bits`` bits of the polynomial string hash ``h = h * base + code(c)``.

    The hash is defined in wrapping 64-bit arithmetic.  Only the low bits are
    kept, and the low bits of a wrapped product or sum depend only on the low
    bits of its operands, so the fold runs modulo ``2**bits`` and never
    overflows.
    """
    mask = (1 << bits) - 1
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("long"))
    return F.aggregate(codes, F.lit(0).cast("long"), lambda h, c: F.pmod(h * base + c, F.lit(mask + 1)))


def java_string_hash(text: Column) -> Column:
    """Java's ``String.hashCode`` (``h = 31 * h + char``, wrapping at 32 bits), as an int."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("long"))
    folded = F.aggregate(codes, F.lit(0).cast("long"), lambda h, c: F.pmod(h * 31 + c, F.lit(1 << 32)))
    return F.when(folded >= (1 << 31), folded - (1 << 32)).otherwise(folded).cast("int")


def scaled_hash_code(text: Column, factor: int = 10) -> Column:
    """Java string hash times ``factor``, wrapping at 32 bits like Java int arithmetic."""
    product = java_string_hash(text).cast("long") * factor
    wrapped = F.pmod(product, F.lit(1 << 32))
    return F.when(wrapped >= (1 << 31), wrapped - (1 << 32)).otherwise(wrapped).cast("int")
