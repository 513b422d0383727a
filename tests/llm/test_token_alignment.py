import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listory.llm import token_alignment
from listory.llm.token_alignment import Stretches, align, align_tokenizers, share_tokenizers


@pytest.fixture(scope="module")
def brute_force():
    """Rows of (n_a, n_b, n_groups, n_links, n_best, count_sum, digest), token by token with both public libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    piece = lambda i: bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()

    def compute(texts):
        grouped, held = [], Counter()
        for text in texts:
            groups = []
            if text:
                whole, a, b = (" " + text).encode(), left.encode(" " + text, add_special_tokens=False), right.encode(text)
                sizes = [len(piece(i)) for i in b]
                ends = set(map(len, prefixes(a.tokens)))
                if b"".join(map(piece, b)) == whole and max(ends) == len(whole):
                    both = ends & {sum(sizes[:k + 1]) for k in range(len(b))}
                    groups = list(zip(cut(a.ids, list(map(len, token_bytes(a.tokens))), both), cut(b, sizes, both), strict=True))
            grouped.append(groups)
            held.update({(x, y) for xs, ys in groups for x in xs for y in ys})
        best = defaultdict(int)
        for (x, _), n in held.items():
            best[x] = max(best[x], n)
        out = []
        for groups in grouped:
            links = [(x, y) for xs, ys in groups for x in xs for y in ys]
            text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
            out.append((sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(links),
                        sum(held[k] == best[k[0]] for k in links), sum(held[k] for k in links),
                        hashlib.sha256(text.encode()).hexdigest() if groups else ""))
        return out
    return compute


def token_bytes(tokens):
    letters = {}
    spare = 256
    for b in range(256):                                           # unprintable bytes are written as letters from 256 on
        if chr(b).isprintable() and not chr(b).isspace() and b != 173:
            letters[chr(b)] = b
        else:
            letters[chr(spare)] = b
            spare += 1
    return [bytes(letters[c] for c in token) for token in tokens]


def prefixes(tokens):
    out = b""
    for token in token_bytes(tokens):
        out += token
        yield out


def cut(ids, sizes, borders):
    groups, at, new = [], 0, []
    for i, size in zip(ids, sizes, strict=True):
        at += size
        new.append(i)
        if at in borders:
            groups.append(new)
            new = []
    return groups


TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces\n\nand lines\t", "<s> <|endoftext|> </s> <unk>",
         "Überraschung für Käthe, naïve café — “quotes” 日本語 👍🏽", "é ﬁ ½  x", "enndst onndble esthtion eringing thhethea", "a" * 3000,
         "x\x00y", "aĠb ▁ c", "12345 67,890.12", " ".join(f"term{i}" for i in range(3000)), "the the the the"]


def test_large_groups_give_the_same_pairs(spark, monkeypatch):
    pair = share_tokenizers(spark).value
    expected = align(pair, TEXTS)
    monkeypatch.setattr(token_alignment, "LISTED", 1)
    for name, values in align(pair, TEXTS).items():
        assert list(values) == list(expected[name])


def test_figures_equal_brute_force(spark, table, brute_force):
    texts = TEXTS
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(table(texts), share_tokenizers(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_odd_rows(spark, table):
    rows = table(["same text", "same text", None, "x"], ids=[4, 4, 4, None])
    shared = share_tokenizers(spark)
    got = sorted((tuple(r)[:6] for r in align_tokenizers(rows, shared).collect()), key=repr)
    assert [r[:2] for r in got] == [(4, 0), (4, 2), (4, 2), (None, 1)]
    assert align_tokenizers(rows.limit(0), shared).collect() == []


def test_known_stretches_are_not_encoded_again(spark, monkeypatch):
    pair = share_tokenizers(spark).value
    known, encoded = Stretches(pair), []
    encode = pair.encode
    monkeypatch.setattr(pair, "encode", lambda stretches: encoded.extend(stretches) or encode(stretches))
    first = align(pair, ["the cat and the dog and the cat"] * 50, known)
    assert sorted(encoded) == [" and", " cat", " dog", " the"]
    again = align(pair, ["the dog and the cat"], known)
    assert len(encoded) == 4
    assert (first["n_a"][0], again["n_a"][0]) == (8, 5)


def test_white_space_between_and_after_words(spark, brute_force):
    """Made-up texts of words, marks and all kinds of white space."""
    rng, pair = random.Random(7), share_tokenizers(spark).value
    parts = [" ", " ", "  ", "    ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u3000", "a", "The", "'s", "'", "12", ";", ";\r", "\x00", "é", "日本", "👍"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)] + ["a ▁ b", " ▁", "a b▁"]
    got = align(pair, texts)
    assert list(zip(*(got[name] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")), strict=True)) == [
        (*row[:4], row[6]) for row in brute_force(texts)]
