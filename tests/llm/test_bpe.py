import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from listory.llm import bpe
from listory.llm.queries import token_digests, vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(vocabulary_path())


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_every_token_has_its_own_slot(vocabulary):
    assert vocabulary.hash.candidates(vocabulary.whole).tolist() == list(range(len(vocabulary.whole)))
    assert sorted(vocabulary.hash.key_of.tolist()) == list(range(len(vocabulary.whole)))


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet="aehlinorst 's\n\t0129.,*é"), st.text(alphabet=" \x1c\x85\xa0 \n")))
def test_ids_equal_the_public_library(vocabulary, library, text):
    ids = vocabulary.encode([text])[0]
    assert ids == library.encode_ordinary(text)
    assert vocabulary.decode(ids) == text.encode()


def test_round_trip_of_a_table(table, library):
    texts = [None, "", "<|endoftext|> it's", "a" * 50_000, " " * 3000 + "x", "naïve \U0001F600 日本"]
    v = bpe.share_vocabulary(table(texts).sparkSession, vocabulary_path())
    got = {r.doc_id: r for r in bpe.encode_texts(table(texts), v).collect()}
    assert [got[i].token_ids for i in range(6)] == [library.encode_ordinary(t or "") for t in texts]
    back = bpe.decode_tokens(bpe.encode_texts(table(texts), v), v).collect()
    assert {r.doc_id: bytes(r.decoded) for r in back} == {i: (t or "").encode() for i, t in enumerate(texts)}
    digests = token_digests(table(texts)).collect()
    assert {r.doc_id: r.n_tokens for r in digests} == {i: len(library.encode_ordinary(t or "")) for i, t in enumerate(texts)}
    assert token_digests(table(texts).limit(0)).collect() == []
