"""Words and word windows of whole Arrow text batches as numpy arrays.

Texts are handled as the UTF-8 bytes of a batch, end to end.  A word is a
maximal run of bytes of one class inside a row; bytes of multi-byte characters
are all >= 0x80, so a class of ASCII characters can be told byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
LONG_WORD = 1 << 20


def _splitmix(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64) * MIX + np.uint64(0x5851F42D4C957F2D)
    return mix(x)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def byte_class(pattern_bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Everything but space, tab, newline, vertical tab, form feed and return.
NOT_SPACE = ~byte_class([0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits and all characters beyond ASCII.
WORD_BYTES = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def slices(batches: Iterator[pa.RecordBatch], text: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold about ``most_bytes`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows end to end, and where each row starts (one more than rows); null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of each row's first word (one more than rows)."""
    inside = table[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begin[cuts] |= inside[cuts]
    last[cuts - 1] |= inside[cuts - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


_BYTES = _splitmix(np.arange(256))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word, the same wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    up = down = None
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + LONG_WORD, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        if up is None or len(up) <= high - low:
            up, down = _powers(max(LONG_WORD + 1, high - low + 1))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTES[data[low:high]] * up[: high - low], out=sums[1:])
        s = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[s]) * down[s]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A hash of each ``size`` consecutive words, rows not told apart."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, seed, np.uint64)
    for i in range(size):
        out *= MIX
        out += words[i : i + n]
    return mix(out)


def row_windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words of all windows that lie in one row, and their rows."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return ragged(first[:-1], counts), rows


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``counts[i]`` of them) for each i, end to end."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
