"""Token files hold exactly what the tokenizer gives for whole texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.token_files import TextEncoder, pack, token_digests, unpack, write_tokens

from .rows import SCHEMA, odd_documents

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_codes_round_trip(numbers):
    ranks = np.array(numbers, np.uint32)
    assert unpack(*pack(ranks), len(ranks)).tolist() == numbers


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(st.text(st.sampled_from("aAeE'’s.,!<|>7 \n\t ́é中🙂İßΣ") | st.characters(exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=8))
def test_pieces_give_the_tokens_of_whole_texts(path, texts):
    texts = texts + ["It's <|endoftext|> here, isn't it?", "<|ENDOFTEXT|>", "é, é,, ,́ x"]
    encode = TextEncoder(path, remember=20)
    for _ in range(2):
        got = encode(pa.array(texts))
        assert [x.tolist() for x in got] == [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_against_the_tokenizer(spark, path):
    rows = [r for r in odd_documents() if r[0] % 5] + [(-4, "negative", None, None, 1), (None, "no id", None, None, 1)]
    tokenizer, at, want = tokenizers.Tokenizer.from_file(path), 0, []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r[0], at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    folder = write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), path, end_id=2)
    assert sorted(map(tuple, token_digests(spark, folder).collect()), key=lambda r: r[1]) == want
    empty = write_tokens(spark.createDataFrame([], SCHEMA), path, end_id=2)
    assert token_digests(spark, empty).collect() == []
