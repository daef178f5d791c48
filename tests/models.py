"""Plain per-record Python models of the rules, used as brute-force references in tests."""

from __future__ import annotations

import math
import re

TRIM_CHARS = "".join(chr(i) for i in range(33))
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def java_split(s: str, sep: str) -> list[str]:
    """``String.split`` for a literal separator: trailing empty strings dropped."""
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def line_rule(value: str | None):
    """``(id, ts, temperature)`` for a valid sensor line, else None."""
    if value is None:
        return None
    f = java_split(value, ",")
    if len(f) < 3 or not re.fullmatch(r"[+-]?[0-9]+", f[1]):
        return None
    ts = int(f[1])
    if not -(2 ** 63) <= ts < 2 ** 63:
        return None
    t = f[2].strip(TRIM_CHARS)
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    if not math.isfinite(v):
        return None
    return f[0], ts, v


def rising_alerts(rows, interval: int):
    """Contract fold for one sensor's rows ``[(order, time, value)]``: ``[(armed_at, fired_at)]``."""
    out = []
    last = None
    armed = deadline = None
    for _, t, v in sorted(rows):
        if last is None:
            last = v
            continue
        if deadline is not None and deadline <= t:
            out.append((armed, deadline))
            armed = deadline = None
        if deadline is None and v >= last:
            armed, deadline = t, t + interval
        elif deadline is not None and v < last:
            armed = deadline = None
        last = v
    if deadline is not None:
        out.append((armed, deadline))
    return out


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def java_hash(s: str, factor: int = 1) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_double(x: float) -> str:
    """Shortest round-trip digits in the JVM ``Double.toString`` layout."""
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    r = repr(x)
    sign = "-" if r.startswith("-") else ""
    r = r.lstrip("-")
    if "e" in r:
        mant, exp = r.split("e")
        exp = int(exp)
    else:
        mant, exp = r, 0
    if "." in mant:
        ip, fp = mant.split(".")
    else:
        ip, fp = mant, ""
    digits = (ip + fp).lstrip("0")
    lead = len(ip + fp) - len((ip + fp).lstrip("0"))
    e10 = len(ip) - 1 + exp - lead if digits else 0
    digits = digits.rstrip("0") or "0"
    a = abs(x)
    if a == 0 or 1e-3 <= a < 1e7:
        if e10 >= 0:
            int_part = (digits + "0" * (e10 + 1))[: e10 + 1] if len(digits) <= e10 + 1 else digits[: e10 + 1]
            frac = digits[e10 + 1:] or "0"
            return f"{sign}{int_part}.{frac}"
        return f"{sign}0.{'0' * (-e10 - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e10}"
