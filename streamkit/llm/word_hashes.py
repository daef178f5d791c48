"""Words of many texts as 64-bit hashes, computed on whole buffers.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A word's
hash depends on its bytes alone, so it is the same in every process.
"""

from __future__ import annotations

import numpy as np

SLICE = 1 << 20
#: ASCII white space becomes a space, A-Z becomes a-z, and all else stays.
FOLD = bytes(32 if b in (32, 9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As above, and ASCII marks separate words.
FOLD_MARKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in FOLD)
_RANDOM = np.random.default_rng(20_240_501)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slice(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte's position and last three bytes (as a number) of each word."""
    b = np.frombuffer(b" " + data + b" ", np.uint8)
    edge = np.diff((b != 32).view(np.int8))
    starts, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    lengths = ends - starts
    power = np.cumprod(np.full(int(lengths.max()), _STEP))
    solid = b != 32
    inner = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.add.reduceat(_BYTE[b[solid]] * power[inner], np.cumsum(lengths) - lengths)
    tail = b[ends - 1].astype(np.int64)
    for back in (2, 3):
        tail = tail * 256 + np.where(lengths >= back, b[ends - np.minimum(back, lengths)], 0)
    return mix(sums), starts - 1, tail


def words(texts: list[bytes], fold: bytes = FOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, their last three bytes, and the number of words of each text."""
    data = b" ".join(texts).translate(fold)
    parts, at = [], 0
    while at < len(data):
        end = len(data) if len(data) - at <= SLICE else data.rfind(b" ", at, at + SLICE) + 1
        if end <= at:  # one word longer than a slice
            end = data.find(b" ", at) + 1 or len(data)
        h, starts, tail = _slice(data[at:end])
        parts.append((h, starts + at, tail))
        at = end
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    h, starts, tail = map(np.concatenate, zip(*parts))
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return h, tail, np.diff(np.searchsorted(starts, bounds))
