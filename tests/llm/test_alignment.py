"""Alignment of two tokenizers against a version that looks at every byte of every text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from postlake.llm import alignment

from .rows import SCHEMA, odd_documents

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts: list[str | None]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    found = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [alignment.byte_level_bytes(a_model.id_to_token(i)) for i in a]
        b_bytes = [alignment.piece_bytes(b_model.id_to_piece(i)) for i in b]
        if not text or b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            found.append(([], [], [], []))
            continue
        of_a, of_b = ([i for i, t in enumerate(x) for _ in t] for x in (a_bytes, b_bytes))  # the token of each byte
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(of_a, of_b))]
        groups, i, j = [], 0, 0
        for at in range(1, len(data) + 1):
            if at == len(data) or (of_a[at] != of_a[at - 1] and of_b[at] != of_b[at - 1]):
                groups.append(f"{','.join(map(str, a[i : of_a[at - 1] + 1]))}|{','.join(map(str, b[j : of_b[at - 1] + 1]))}")
                i, j = of_a[at - 1] + 1, of_b[at - 1] + 1
        found.append((a, b, groups, links))
    count = Counter(p for f in found for p in set(f[3]))
    top = defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    return [
        (len(a), len(b), len(g), len(p), sum(count[x] == top[x[0]] for x in p), sum(count[x] for x in p), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for a, b, g, p in found
    ]


@pytest.mark.parametrize("limit", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_of_odd_texts(spark, monkeypatch, limit):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", limit)
    r = random.Random(5)
    letters = ["a", "The", "é", "中", "🙂", "👩‍👩‍👧", " ", "  ", "\n", "\t", "▁", "ﬁ", "<s>", "<|endoftext|>", "<0x41>", "'s", "12", "\x00", "\x1c", "\xa0", "é", "-", "\r\n"]
    rows = odd_documents(n=60) + [(1000 + i, "".join(r.choice(letters) for _ in range(r.randrange(12))), "en", "s", 1) for i in range(600)]
    rows += [(5000, "x" * 5000, None, None, 0), (5001, "word " * 3000, None, None, 0)] + rows[:2]
    got = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA), *PATHS).collect()
    want = [(row[0], *w) for row, w in zip(rows, plain([row[1] for row in rows]))]
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_texts(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *PATHS).collect() == []


def test_spans_are_refined_where_tokens_share_a_character():
    # a letter, two tokens of one two-byte character that both report its span, a letter
    begin, end, size = np.array([0, 1, 1, 3]), np.array([1, 3, 3, 4]), np.array([1, 1, 1, 1])
    assert alignment.exact_ends(begin, end, size).tolist() == [1, 2, 3, 4]
