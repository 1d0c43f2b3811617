"""Words of a text as arrays: where each begins and ends, and a 64-bit hash of its lower-case form.

A word is a run of letters, digits and underscores; every character beyond ASCII that is no space or
punctuation mark counts as a letter. Chinese characters and kana, which are written without spaces, are
each a word of their own. The whole text is handled by a few vector operations.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
#: Ranges of separators beyond ASCII: Latin-1 signs, general, CJK and full-width punctuation.
_SIGNS = (
    *((0x80, 0xA9), (0xAB, 0xB4), (0xB6, 0xB9), (0xBB, 0xBF), (0xD7, 0xD7), (0xF7, 0xF7), (0x2000, 0x206F)),
    *((0x3000, 0x3004), (0x3008, 0x303F), (0x30A0, 0x30A0), (0x30FB, 0x30FB), (0xFE10, 0xFE1F), (0xFE30, 0xFE6F)),
    *((0xFEFF, 0xFEFF), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF3E), (0xFF40, 0xFF40), (0xFF5B, 0xFF65)),
)
#: Ranges of characters that are words: kana and Chinese characters, rare and half-width ones included.
_WHOLE_WORDS = (
    *((0x3005, 0x3007), (0x3041, 0x309F), (0x30A1, 0x30FA), (0x30FC, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF)),
    *((0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF)),
)

#: What each code point is: a separator, a letter or a whole word.
_SEPARATOR, _LETTER, _WHOLE = 0, 1, 2
_KINDS = np.full(0x110000, _LETTER, dtype=np.uint8)
_KINDS[:0x80] = [chr(c).isalnum() or c == 0x5F for c in range(0x80)]
for _ranges, _kind in ((_SIGNS, _SEPARATOR), (_WHOLE_WORDS, _WHOLE)):
    for _low, _high in _ranges:
        _KINDS[_low : _high + 1] = _kind


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BLOCK = 1 << 16
_UP, _DOWN = _powers(_ODD, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _ODD
    return x ^ (x >> np.uint64(31))


def lower(text: str) -> str:
    """Lower-case form with every character in its place, so that positions hold for the text itself."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def hashed_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in code points, and its hash. A null text has no words."""
    points = np.frombuffer(lower(text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = np.zeros(len(points) + 2, dtype=np.uint8)
    kinds[1:-1] = _KINDS[points]
    before, after = kinds[:-1], kinds[1:]
    edge = (before != after) | (after == _WHOLE)
    starts, ends = np.flatnonzero(edge & (after != _SEPARATOR)), np.flatnonzero(edge & (before != _SEPARATOR))
    if len(points) <= _BLOCK:
        up, down = _UP, _DOWN
    else:
        up, down = _powers(_ODD, len(points) + 1), _powers(_INVERSE, len(points) + 1)
    total = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(mixed(points.astype(np.uint64) + _ODD) * up[: len(points)], out=total[1:])
    return starts, ends, mixed((total[ends] - total[starts]) * down[starts])


def n_grams(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at `offsets` from each position where all of them exist."""
    n = len(words) - offsets[-1]
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for k in offsets if n > 0 else ():
        out = (out + words[k : k + n]) * _ODD + np.uint64(k + 1)
        out ^= out >> np.uint64(29)
    return mixed(out)
