"""String functions with the semantics of the JVM ``String`` methods sensor jobs rely on.

All of them are built from Spark expressions, so they stay inside whole-stage
code generation instead of crossing into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: Column | str, pattern: str) -> Column:
    """Split like ``String.split(regex)``: trailing empty strings are dropped.

    Inner and leading empty strings stay.  A string in which the pattern never
    matches (including the empty string) gives a one-element array holding the
    string itself, and a string made only of separators gives an empty array.
    Spark's own ``split`` keeps trailing empties even with limit 0, so the
    trailing separators are stripped first.  No lambda is involved, so the
    expression stays inside generated code.
    """
    s = _col(c)
    stripped = F.regexp_replace(s, rf"(?:{pattern})+\z", "")
    return (F.when(~s.rlike(pattern), F.array(s))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as ``String.length()`` counts it.

    Spark's ``length`` counts code points, so characters outside the basic
    multilingual plane (emoji, for instance) count once there but twice here.
    """
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def java_hash_code(c: Column | str, factor: int = 1) -> Column:
    """``String.hashCode() * factor`` in wrapping 32-bit arithmetic, widened to bigint.

    The hash folds ``h = 31 * h + unit`` over the UTF-16 code units.  The fold
    keeps ``h`` in ``[0, 2^32)`` with ``pmod`` so no step overflows a long, and
    the final value is re-signed.
    """
    utf16 = F.encode(_col(c), "UTF-16BE")
    units = F.octet_length(utf16) / 2

    def unit_at(i: Column) -> Column:
        pair = F.substring(F.hex(utf16), i * 4 + 1, 4)
        return F.conv(pair, 16, 10).cast("long")

    unsigned = F.aggregate(
        F.sequence(F.lit(0), (units - 1).cast("int")),
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(h * 31 + unit_at(i), F.lit(_TWO_32)),
    )
    unsigned = F.when(units == 0, F.lit(0).cast("long")).otherwise(unsigned)
    scaled = F.pmod(unsigned * F.lit(factor), F.lit(_TWO_32))
    signed = F.when(scaled >= _TWO_31, scaled - F.lit(_TWO_32)).otherwise(scaled)
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(signed).cast("long")
