"""Context-triggered piecewise hashing: fingerprints that survive local edits.

A rolling hash over seven bytes decides where a text is cut, so an edit moves no
cut outside its own surroundings. Each piece adds one character to the
signature. Fingerprints hold two signatures, for a block size and its double,
and are compared by edit distance wherever their block sizes meet.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from precinct.llm.words import seeded

#: Pieces that the block size aims at, those below which it is halved and those beyond which it is doubled.
PIECES, MIN_PIECES, MAX_PIECES = 96, 24, 256
#: Times that a signature notes one and the same piece, so that repeated lines don't fill it.
REPEATS = 3
#: Characters in a row that two signatures must share; fewer arise by chance.
COMMON_RUN = 4

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_BYTES = (seeded(256, 5) >> np.uint64(32)).astype(np.uint32)
_BASE = 0x01000193


def _factor(n: int) -> np.uint32:
    return np.uint32(pow(_BASE, n, 1 << 32))


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the last seven bytes at each byte."""
    def shifted(x: np.ndarray, n: int) -> np.ndarray:
        return np.concatenate([np.zeros(min(n, len(x)), np.uint32), x[:-n] * _factor(n)])

    one = _BYTES[data]
    two = one + shifted(one, 1)
    four = two + shifted(two, 2)
    seven = four + shifted(two, 4) + shifted(one, 6)
    return seven ^ (seven >> np.uint32(15))


def _signature(data: bytes, values: np.ndarray, at: np.ndarray) -> str:
    """One character for each piece; ``at`` has the last bytes of the pieces."""
    if not len(at) or at[-1] != len(data) - 1:
        at = np.append(at, len(data) - 1)
    seen: dict[tuple[int, int], int] = {}
    signature, start = [], 0
    for end, value in zip((at + 1).tolist(), values[at].tolist()):
        piece = crc32(data[start:end])
        times = seen[piece, value] = seen.get((piece, value), 0) + 1
        if times <= REPEATS:
            signature.append(_ALPHABET[piece & 63])
        start = end
    return "".join(signature)


def _noted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes and how often a signature notes a piece that ends in each."""
    distinct, counts = np.unique(values, return_counts=True)
    return distinct, np.minimum(counts, REPEATS)


def _fitting_block(values: np.ndarray, block: int) -> int:
    """The block size next to ``block`` that gives enough pieces and, if possible, not too many."""
    if MIN_PIECES <= _noted(values[(values & np.uint32(block - 1)) == 0])[1].sum() <= MAX_PIECES:
        return block
    distinct, times = _noted(values)

    def pieces(size: int) -> int:
        return times[(distinct & np.uint32(size - 1)) == 0].sum()

    while block > 1 and pieces(block) < MIN_PIECES:
        block //= 2
    while pieces(block) > MAX_PIECES and pieces(2 * block) >= MIN_PIECES:
        block *= 2
    return block


def fingerprint_text(data: bytes | None) -> str:
    """``block:signature:signature at the double block``; null counts as empty."""
    if not data:
        return "1::"
    values = _rolling(np.frombuffer(data, np.uint8))
    block = 1
    while block * PIECES < len(data):
        block *= 2
    block = _fitting_block(values, block)
    at = np.flatnonzero((values & np.uint32(block - 1)) == 0)
    coarse = at[(values[at] & np.uint32(block)) == 0]
    return f"{block}:{_signature(data, values, at)}:{_signature(data, values, coarse)}"


def _common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:
        hit = row & where.get(c, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _signature_likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0 if len(a) >= COMMON_RUN else 0.0
    runs = {a[i:i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i:i + COMMON_RUN] in runs for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    # Edit distance by insertions and deletions is len(a) + len(b) - 2 * common.
    return 2 * _common_length(a, b) / (len(a) + len(b))


def compare(one: str | None, other: str | None) -> float:
    """Likeness of two fingerprints from 0 to 1; equal ones have 1, null counts as empty."""
    one, other = one or "1::", other or "1::"
    if one == other:
        return 1.0
    (m, a1, a2), (n, b1, b2) = one.split(":"), other.split(":")
    m, n = int(m), int(n)
    if m == n:
        return max(_signature_likeness(a1, b1), _signature_likeness(a2, b2))
    if m == 2 * n:
        return _signature_likeness(a1, b2)
    return _signature_likeness(a2, b1) if n == 2 * m else 0.0


@pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each whole text, given as binary."""
    return texts.map(fingerprint_text, na_action=None)


@pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two columns of fingerprints."""
    return pd.Series([compare(a, b) for a, b in zip(one, other)], dtype=float)
