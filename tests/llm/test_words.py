"""Word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tally.llm import words


@pytest.mark.parametrize("stretch", [1, 7, 64])
def test_hashes_do_not_depend_on_how_much_is_hashed_at_once(monkeypatch, stretch):
    texts = pa.array(["", "  ", "a" * 100 + " b c é", None, " x y\n", "one two one", "b"])
    whole = words.split(texts).keys()
    monkeypatch.setattr(words, "STRETCH", stretch)
    assert (words.split(texts).keys() == whole).all()
    assert len(np.unique(whole)) == 8 and whole[1] == whole[-1]
