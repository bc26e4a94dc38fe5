"""Words and word shingles of Arrow text columns as numpy arrays, without a Python object per word.

Texts are lower-cased for A-Z only and split into words at the six ASCII white
space characters, byte by byte, which is safe in UTF-8. A word is known by a
64-bit hash of its bytes, a shingle by a 64-bit hash of five words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_BASE))


_BYTE_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``max_bytes`` of text each, one long text at least."""
    offsets, _ = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and UTF-8 bytes of a text column; nulls are empty."""
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]


class WordHasher:
    """Hashes words with running sums of byte values times powers of an odd base, window by window."""

    def __init__(self) -> None:
        self._up = _powers(_BASE, _WINDOW)
        self._down = _powers(_BASE_INVERSE, _WINDOW)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One hash per word of all texts in order, and the bounds of each text among them."""
        offsets, data = text_bytes(texts)
        letter = ~_SPACE[data]
        breaks = np.zeros(len(data) + 1, dtype=bool)
        breaks[offsets] = True
        begins = letter.copy()
        begins[1:] &= ~letter[:-1] | breaks[1:-1]
        ends = letter
        ends[:-1] &= ~letter[1:] | breaks[1:-1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            to = max(int(np.searchsorted(stops, starts[at] + _WINDOW, side="right")), at + 1)
            hashes[at:to] = self._window(data, starts[at:to], stops[at:to])
            at = to
        return mix(hashes), np.searchsorted(starts, offsets)

    def _window(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        first, size = starts[0], int(stops[-1] - starts[0])
        up, down = self._up, self._down
        if size > _WINDOW:
            up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[first : first + size]] * up[:size], out=sums[1:])
        return (sums[stops - first] - sums[starts - first]) * down[starts - first]

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted distinct shingles of each text; a text of one to four words has one shingle of all its words."""
        words, bounds = self.words(texts)
        runs = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            runs = mix(runs + words[k : k + len(runs)])
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if stop - start >= SHINGLE_WORDS:
                found = np.sort(runs[start : stop - SHINGLE_WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif stop > start:
                whole = np.full(1, stop - start, dtype=np.uint64)
                for word in words[start:stop]:
                    whole = mix(whole + word)
                yield whole
            else:
                yield np.zeros(0, dtype=np.uint64)
