import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from listory.llm.words import runs, slices, words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab é \t\n\x1c ", max_size=12)), max_size=8)


@given(TEXTS)
def test_words_and_runs_equal_a_regular_expression(texts):
    hashes, offsets = words(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert np.diff(offsets).tolist() == [len(w) for w in expected]
    flat = [w for ws in expected for w in ws]
    assert len(set(hashes.tolist())) == len(set(flat))
    assert len(set(zip(hashes.tolist(), flat, strict=True))) == len(set(flat))
    found, row, place = runs(hashes, offsets, 2)
    pairs = [(i, j, tuple(w[j:j + 2])) for i, w in enumerate(expected) for j in range(len(w) - 1)]
    assert list(zip(row.tolist(), place.tolist(), strict=True)) == [p[:2] for p in pairs]
    assert len(set(found.tolist())) == len({p[2] for p in pairs})


def test_long_texts_hash_alike_across_blocks():
    long_word = "x" * 600_000
    text = " ".join(["ab", "cd"] * 400_000)
    hashes, offsets = words(pa.array([text, long_word, "cd ab " + long_word]))
    assert offsets.tolist() == [0, 800_000, 800_001, 800_004]
    assert len(set(hashes.tolist())) == 3 and hashes[800_000] == hashes[-1]
    assert (hashes[:800_000:2] == hashes[0]).all() and hashes[1] == hashes[800_001]


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 3_000_000, None, "", "b" * 1_500_000, "c" * 1_500_000])], ["text"])
    pieces = list(slices(iter([batch]), "text"))
    assert len(pieces) > 1 and sum(p.num_rows for p in pieces) == 5
    assert list(slices(iter([batch.slice(0, 0)]), "text")) == []
