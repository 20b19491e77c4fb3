"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than the ASCII blanks 0x20 and 0x09-0x0D, with
A-Z lower-cased. Texts arrive as Arrow binary arrays (UTF-8), so all work runs
on the bytes of a whole batch with numpy instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is hashed in several windows.
WINDOW_BYTES = 1 << 18
#: Text bytes of the rows whose words are held at once.
SLICE_BYTES = 4 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finalizer)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, equal on every machine."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = np.where(_BLANK, np.uint64(0), seeded(256, 1)[_LOWER] | np.uint64(1))


def _powers(n: int) -> np.ndarray:
    base = np.full(n, 0x9E3779B97F4A7C15 | 1, dtype=np.uint64)
    base[:1] = 1
    return np.multiply.accumulate(base)


_SHORT_POWERS = _powers(4096)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a binary column and the len+1 offsets of its texts; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text in the column each."""
    rows = max(1, int(len(batch) * SLICE_BYTES / max(batch.column(column).nbytes, SLICE_BYTES)))
    for lo in range(0, len(batch), rows):
        yield batch.slice(lo, rows)


def _windows(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into windows that end before a blank or at the end of a text."""
    lo = 0
    while lo < len(data):
        hi = lo + WINDOW_BYTES
        while hi < len(data):
            blanks = np.flatnonzero(_BLANK[data[hi:hi + WINDOW_BYTES]])
            following = starts[np.searchsorted(starts, hi)] if starts[-1] >= hi else len(data)
            cut = min(hi + int(blanks[0]) if len(blanks) else len(data), int(following))
            if len(blanks) or following <= hi + WINDOW_BYTES:
                hi = cut
                break
            hi += WINDOW_BYTES
        yield lo, min(hi, len(data))
        lo = hi


def _window_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; ``starts`` are the texts' first bytes."""
    blank = _BLANK[data]
    first = ~blank
    first[1:] &= blank[:-1]
    first[starts] = ~blank[starts]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), begins
    data = data[begins[0]:]
    at = (begins - begins[0]).astype(np.int32)
    spans = np.diff(at, append=np.int32(len(data)))
    position = np.arange(len(data), dtype=np.int32) - np.repeat(at, spans)
    longest = int(spans.max())
    powers = _SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest)
    parts = np.take(_BYTE_VALUES, data)  # blanks count as 0
    parts *= np.take(powers, position)
    return mix(np.add.reduceat(parts, at)), begins


def located_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of all words in the joined texts that ``at`` parts."""
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    starts = np.unique(at[:-1]) if len(at) > 1 else np.zeros(1, np.int64)
    for lo, hi in _windows(data, starts):
        own = starts[np.searchsorted(starts, lo):np.searchsorted(starts, hi)] - lo
        found, first = _window_words(data[lo:hi], own)
        hashes.append(found)
        begins.append(first + lo)
    return np.concatenate(hashes), np.concatenate(begins)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and len+1 offsets that part them by text."""
    data, at = text_bytes(texts)
    hashes, begins = located_words(data, at)
    return hashes, np.searchsorted(begins, at)
