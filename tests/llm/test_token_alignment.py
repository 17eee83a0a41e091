"""Alignment of tokenizers against a plain Python version that walks over bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from gridplane.llm import token_alignment as T


@pytest.fixture(scope="module")
def models():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain(pair: T.TokenizerPair, text: str | None):
    """Groups as written and all links of one text, from the tokens at every byte."""
    if not text:
        return "", [], 0, 0
    a, b = pair.slow_a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    if b"".join(pair.a_bytes[i] for i in a) != (" " + text).encode() or b"".join(pair.b_bytes[i] for i in b) != (" " + text).encode():
        return "", [], 0, 0
    at_a = [k for k, i in enumerate(a) for _ in pair.a_bytes[i]]
    at_b = [k for k, i in enumerate(b) for _ in pair.b_bytes[i]]
    links = [(a[i], b[j]) for i, j in sorted(set(zip(at_a, at_b)))]
    groups, one, two = [], [], []
    for k, (i, j) in enumerate(zip(at_a, at_b)):
        end_a, end_b = (k + 1 == len(at) or at[k + 1] != at[k] for at in (at_a, at_b))
        one += [str(a[i])] * end_a
        two += [str(b[j])] * end_b
        if end_a and end_b:
            groups.append(f"{','.join(one)}|{','.join(two)}")
            one, two = [], []
    return ";".join(groups), links, len(a), len(b)


TEXTS = ["The internationalisation of tokenisation", "", None, "a  b\n\n\tc é ß 漢字 🙂", "x", " ", "<|endoftext|> <s> </s>", "odd ▁ mark", "the the the the the",
         "1234567890" * 30, "The internationalisation of tokenisation", "\u0000 null", "é fi ﬁ"]


def test_equals_a_plain_version(spark, models, monkeypatch):
    monkeypatch.setattr(T, "PART", 40)
    words = "the of tokenisation unbelievably rainfall über 12,345 don't co-operate naïve".split()
    texts = TEXTS + [" ".join(random.Random(i).choices(words, k=i)) for i in range(1, 60)]
    rows = spark.createDataFrame([(None if i == 3 else i, t, "x") for i, t in enumerate(texts)], "id long, text string, block string").repartition(3)
    table = T.encoded(rows, *models, ["id"])
    got = {r.id: tuple(r)[1:] for r in T.aligned(table).collect()}
    pair = T.tokenizer_pair(*models)
    found = [plain(pair, t) for t in texts]
    count = Counter(link for _, links, _, _ in found for link in links)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(top.get(b, 0), n)
    for i, (groups, links, n_a, n_b) in enumerate(found):
        want = (n_a, n_b, len(groups.split(";")) if groups else 0, len(links), sum(count[p] == top[p[1]] for p in links), sum(count[p] for p in links),
                hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert got[None if i == 3 else i] == want, texts[i]
    scores = {(r.a, r.b): (r.n_links, r.n_documents) for r in T.pair_scores(table).collect()}
    assert scores == {p: (n, sum(p in links for _, links, _, _ in found)) for p, n in count.items()}


def test_parts_leave_tokens_as_they_are(models):
    pair = T.tokenizer_pair(*models)
    text = " ".join(random.Random(1).choices(["rain", "l'été", "  two", "3.5", "\n", "(x)", "über"], k=60_000))
    assert len(T.parts(text)) > 3 and " ".join(T.parts(text)) == text
    assert pair.encode([text]) == ([pair.slow_a.encode(" " + text, add_special_tokens=False).ids], [pair.b.encode(text)])


def test_bitmaps_round_trip():
    rnd = random.Random(2)
    lists = [sorted(rnd.sample(range(T.BLOCK), n)) for n in (1, 2, 255, 256, 257, 3000, T.BLOCK)]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    maps = T.bitmaps(owner, np.array([d for x in lists for d in x]))
    assert max(len(m) for m in maps.to_pylist()) == T.BLOCK // 8
    back = sorted(zip(*map(np.ndarray.tolist, T.set_bits(maps))))
    assert back == [(i, d) for i, x in enumerate(lists) for d in x] and len(T.bitmaps(owner[:0], owner[:0])) == 0


def test_no_rows(spark, models):
    none = spark.createDataFrame([], "id long, text string")
    assert T.aligned(T.encoded(none, *models, ["id"])).count() == 0
