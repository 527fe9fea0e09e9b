"""Words and word shingles of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; the letters A-Z count as a-z. Texts are taken whole; a null text has no
words. Work goes through windows of a few hundred thousand bytes, so memory follows the
window and the number of words, not the length of the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_WINDOW = 1 << 18
_MASK = (1 << 64) - 1
_POWER = 0x9E3779B97F4A7C15
_SHINGLE_POWER = 0xD6E8FEB86659FD93

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly; one-to-one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _byte_values(between: np.ndarray) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)[LOWER])
    values[between] = 0
    return values


_BYTE = _byte_values(SPACE)
#: Bytes between words when punctuation is left out: all of ASCII but letters and digits.
PUNCTUATION = np.arange(256) < 128
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_BARE_BYTE = _byte_values(PUNCTUATION)
_UP = _powers(_POWER, _WINDOW)
_DOWN = _powers(pow(_POWER, -1, 1 << 64), _WINDOW)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more for the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE) -> np.ndarray:
    """Byte positions at which a word starts; no word runs from one text into the next."""
    word = ~between[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    start[first] = word[first]
    return np.flatnonzero(start)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in order, and the number of words before each text (and in all)."""
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds)
    return hash_at(data, starts), np.searchsorted(starts, bounds)


def hash_at(data: np.ndarray, starts: np.ndarray, bare: bool = False) -> np.ndarray:
    """One hash per word, given where words start; ``bare`` leaves punctuation out."""
    values = _BARE_BYTE if bare else _BYTE
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + _WINDOW)))
        high = starts[to] if to < len(starts) else len(data)
        if high - low > _WINDOW and to - at > 1:
            to -= 1
            high = starts[to]
        n = high - low
        up, down = (_UP, _DOWN) if n <= _WINDOW else (_powers(_POWER, n), _DOWN)
        here = starts[at:to] - low
        out[at:to] = np.add.reduceat(values[data[low:high]] * up[:n], here) * down[here]
        at = to
    return mix(out)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """One hash per run of ``size`` words, and the number of runs before each text (and in all).

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    n = np.diff(bounds)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    first = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], runs)
    out = np.zeros(ends[-1], np.uint64)
    power = 1
    for k in range(size):
        power = power * _SHINGLE_POWER & _MASK
        out += padded[first + k] * np.uint64(power)
    for text in np.flatnonzero((n > 0) & (n < size)):
        value = int(n[text])
        for k, word in enumerate(words[bounds[text] : bounds[text + 1]].tolist()):
            value += word * pow(_SHINGLE_POWER, k + 1, 1 << 64)
        out[ends[text]] = value & _MASK
    return mix(out), ends
