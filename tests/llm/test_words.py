"""Word hashes against Python's own splitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from precinct.llm import words

TEXTS = st.lists(st.none() | st.text(alphabet="aAbZé \t\n\x0b\x85 ", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([1, 3, 7, 1 << 18]))
def test_same_words_same_hashes(texts, window):
    split = [(t or "").encode().lower().split() for t in texts]
    usual, words.WINDOW_BYTES = words.WINDOW_BYTES, window
    try:
        hashes, at = words.hashed_words(pa.array([None if t is None else t.encode() for t in texts], pa.binary()))
    finally:
        words.WINDOW_BYTES = usual
    assert np.diff(at).tolist() == [len(s) for s in split]
    flat = [w for s in split for w in s]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
