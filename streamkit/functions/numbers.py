"""Number formatting with the JVM's ``Double.toString`` layout and shortest digits.

Sensor records are published as text: ``30.0``, ``11.9``, ``-127.0``,
``1.0E7``.  The layout is the JVM's: plain notation with at least one
fractional digit for magnitudes in ``[10^-3, 10^7)``, otherwise
``d.dddE<exp>``.  The digits are the shortest that read back as the same
double.

Spark's cast to string already produces this layout, and its digits are the
shortest for everything up to 15 significant digits.  For longer outputs the
older JVM algorithm can emit a digit too many (``2.82879384806159008E17``), so
those rows take a second, exact path: try precisions 1..17 with
``format_string`` and keep the first that round-trips.  Both paths are Spark
expressions; the second only runs for the rare rows that need it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_layout(x: Column, digits: Column, exp10: Column) -> Column:
    """Lay out significant ``digits`` (no point, no sign) with decimal exponent ``exp10``."""
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    nd = F.length(digits)
    # Plain notation, exponent >= 0: integer part then fraction (at least "0").
    int_part = F.rpad(digits, F.greatest(nd, exp10 + 1), "0").substr(F.lit(1), exp10 + 1)
    frac_pos = F.substring(digits, exp10 + 2, 1000)
    plain_pos = F.concat(int_part, F.lit("."),
                         F.when(F.length(frac_pos) == 0, F.lit("0")).otherwise(frac_pos))
    # Plain notation, exponent < 0: leading zeros after the point.
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp10 - 1), digits)
    tail = F.substring(digits, 2, 1000)
    sci = F.concat(F.substring(digits, 1, 1), F.lit("."),
                   F.when(F.length(tail) == 0, F.lit("0")).otherwise(tail),
                   F.lit("E"), exp10.cast("string"))
    ax = F.abs(x)
    body = (F.when((ax >= 1e-3) & (ax < 1e7),
                   F.when(exp10 >= 0, plain_pos).otherwise(plain_neg))
            .otherwise(sci))
    return F.concat(sign, body)


def _shortest_exact(x: Column) -> Column:
    """Shortest round-trip digits: the first precision 1..17 whose ``%e`` form reads back as ``x``."""
    def sci(p: Column) -> Column:
        pattern = F.concat(F.lit("%."), (p - 1).cast("string"), F.lit("e"))
        return F.call_function("format_string", pattern, x)

    chosen = F.aggregate(
        F.sequence(F.lit(1), F.lit(17)), F.lit("").cast("string"),
        lambda acc, p: F.when((acc == "") & (sci(p).cast("double") == x), sci(p)).otherwise(acc))
    mant = F.regexp_extract(chosen, r"^-?([0-9.]+)e", 1)
    exp10 = F.regexp_extract(chosen, r"e([+-][0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"0+$", "")
    digits = F.when(F.length(digits) == 0, F.lit("0")).otherwise(digits)
    return _java_layout(x, digits, exp10)


def java_double_string(c: Column | str) -> Column:
    """Render a double as the shortest round-trip decimal in the JVM layout.

    Null stays null; NaN and infinities print as ``NaN``, ``Infinity`` and
    ``-Infinity``.
    """
    x = _col(c)
    fast = x.cast("string")
    # Cheap over-approximation of "may not be shortest": more than 15 digits
    # in total, or a trailing zero that is not the lone ".0".
    digits = F.length(fast) - F.length(F.translate(fast, "0123456789", ""))
    suspicious = (digits > 15) | (fast.endswith("0") & ~fast.endswith(".0"))
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(finite & suspicious & (x != 0), _shortest_exact(x))
            .otherwise(fast))
