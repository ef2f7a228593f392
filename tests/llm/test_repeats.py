"""Removed bytes against a count of every string."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlake.llm.repeats import cut_repeats, row_key

from .rows import SCHEMA, odd_documents


def expected(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone.update(range(i, i + size))
        out.append((bytes(b for i, b in enumerate(d) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    return out


@pytest.mark.parametrize("size", [60, 400])
def test_against_every_string(spark, size):
    r = random.Random(size)
    prose = lambda n: "".join(r.choice("abcdefg hé\n") for _ in range(n))
    passages, texts = [prose(size + r.choice([-1, 0, 1, 5, 90, 300])) for _ in range(12)], []
    for _ in range(60):
        texts.append(prose(r.choice([0, 10, 200])) + "".join(r.choice(passages) + prose(r.choice([0, 3, 50])) for _ in range(r.choice([0, 1, 2]))))
    texts += [texts[5], texts[9][:-1], "ab" * size, "x" * size, "x" * (size - 1), "y" * (size + 1), "abc" * size + "!" + "bca" * (size // 3), None, ""]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)] + [(1000 + d[0], *d[1:]) for d in odd_documents()]
    rows += rows[:2]  # repeated rows are copies too
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    cut = {x["row"]: x for x in cut_repeats(docs, size).collect()}
    keys = {x["doc_id"]: x["row"] for x in docs.select("doc_id", row_key().alias("row")).collect()}
    for (doc_id, text, *_), (kept, removed, spans) in zip(rows, expected([x[1] for x in rows], size)):
        got = cut.get(keys[doc_id])
        assert (bytes(got["kept"]), sum(s["end"] - s["begin"] for s in got["spans"]), len(got["spans"])) == (kept, removed, spans) if got else not removed, text
    assert cut_repeats(docs.filter(F.lit(False)), size).collect() == []
