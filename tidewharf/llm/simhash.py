"""64-bit fingerprints as bigint columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64


def bit_mask(bits: Column) -> Column:
    """Return a bigint mask with the given bit positions set."""
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        bits,
        one - 1,
        lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", one, bit)),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits, treating it as unsigned."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")
