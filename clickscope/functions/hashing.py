"""The signed 32-bit string hash stored in the history and keyword tables.

``h = 31 * h + unit`` over the UTF-16 code units of the text, starting at 0,
wrapping at 32 bits. It is *not* Spark's ``hash`` (Murmur3). Different texts can
share a hash, so it never stands in for the text in joins or grouping.

The fold runs in 64 bits with a modulus, because ANSI mode forbids integer
overflow. The expression is interpreted rather than code-generated, so jobs
apply it after grouping, once per distinct text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(text: Column | str) -> Column:
    """Signed 32-bit ``31 * h + unit`` hash of a string column; null stays null."""
    t = F.col(text) if isinstance(text, str) else text
    # Each UTF-16 code unit is four hex digits of the UTF-16BE encoding.
    units = F.regexp_extract_all(F.hex(F.encode(t, "UTF-16BE")), F.lit(".{4}"), 0)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % _TWO_32,
        lambda h: F.when(h >= _TWO_31, h - _TWO_32).otherwise(h),
    )
    return folded.cast("int")
