"""Words and word shingles of Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased. Every word becomes a 64-bit
hash, computed for a whole batch at once, so no Python code runs per word.
Missing texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

# Frequent function words by language.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "that", "is", "was", "for", "with", "it", "as", "on", "be", "at", "by", "this"),
    "de": ("der", "die", "das", "und", "zu", "den", "ist", "von", "mit", "sich", "auf", "für", "nicht", "ein", "eine"),
    "fr": ("le", "la", "les", "des", "et", "un", "une", "du", "est", "que", "dans", "pour", "pas", "en", "de"),
    "es": ("el", "los", "las", "y", "del", "se", "por", "con", "no", "una", "su", "al", "que", "la", "de"),
}

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Bytes per step of the hashing: its 64-bit work arrays stay within the cache.
_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[_IS_SPACE] = 0
    return values


_BYTE_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64; the common length is kept."""
    if n <= _STEP and base in _powers:
        return _powers[base][:n]
    table = np.full(max(n, _STEP), base, np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if n <= _STEP:
        _powers[base] = table
    return table[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string (UTF-8) or binary column and the ``len + 1`` bounds of its rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where all words start and end; a word ends with its text."""
    solid = ~_IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = solid[edges]
    edges = bounds[1:][bounds[1:] > 0] - 1
    last[edges] = solid[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def leading_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` bytes from each start, lower-cased; zeros stand behind
    shorter words."""
    at = starts[:, None] + np.arange(size)
    return np.where(at < ends[:, None], LOWER[data[np.minimum(at, len(data) - 1)]], 0).astype(np.uint8)


class Words(NamedTuple):
    hashes: np.ndarray
    """One 64-bit hash per word, text after text."""
    bounds: np.ndarray
    """Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""


def hash_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    starts, _ = word_spans(data, bounds)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + _STEP)))
        high = starts[to] if to < len(starts) else len(data)
        if to == len(starts) and high - low > _STEP:
            high = low + len(data[low:high].tobytes().rstrip(SPACES))
        own = starts[at:to] - low
        values = _BYTE_VALUES[data[low:high]] * _power_table(_BASE, high - low)
        hashes[at:to] = np.add.reduceat(values, own) * _power_table(_INVERSE, high - low)[own]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, bounds))


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """Hashes of every run of ``size`` words. A text with fewer words gives its
    whole sequence as one shingle, one without words gives none."""
    h, bounds = words
    counts = np.diff(bounds)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k, factor in enumerate(factors):
        runs += h[k:k + len(runs)] * factor
    amounts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(amounts)))
    from_word = np.repeat(bounds[:-1] - out_bounds[:-1], amounts) + np.arange(out_bounds[-1])
    out = np.zeros(out_bounds[-1], np.uint64)
    whole = np.repeat(counts >= size, amounts)
    out[whole] = runs[from_word[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = h[bounds[i]:bounds[i + 1]]
        out[out_bounds[i]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return Words(mix(out), out_bounds)


def in_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
              most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices with up to ``most_bytes`` of text each, and
    one row at least, so that work arrays stay small whatever the texts' length."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
