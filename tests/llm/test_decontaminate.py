"""Benchmark hits against a search for every window."""

import random
import re

import pytest

from postlake.llm.decontaminate import benchmark_hits, remove_benchmark

from .rows import SCHEMA, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_words", [100_000, 60])
def test_hits_against_every_window(spark, block_words):
    r = random.Random(5)
    vocabulary = ["a", "b", "c", "é", "7"]
    items = [(i, " ".join(r.choice(vocabulary) for _ in range(r.choice([5, 6, 9, 10, 11, 25])))) for i in range(25)]
    items += [(30, None), (31, "..."), (32, items[3][1]), (3, items[4][1]), (40, "single-only words")]
    docs = [(i, " ".join(r.choice(vocabulary) for _ in range(r.choice([0, 4, 12, 80]))), "", "", 0) for i in range(60)]
    docs += [(100 + i, f"X, {t}! y", "", "", 0) for i, t in items if t] + [(1000 + d[0], *d[1:]) for d in odd_documents()]
    got = benchmark_hits(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), ["doc_id"], block_words=block_words)
    got = sorted((r["doc_id"], r["hits"]["n_words"], r["hits"]["n_hit"], tuple(r["hits"]["items"])) for r in got.collect())
    want = []
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            n = min(10, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        want.append((doc_id, len(own), len(hit), tuple(sorted(found))))
    assert got == sorted(want)


@pytest.mark.parametrize("block_words", [100_000, 5])
def test_passages_are_cut_out(spark, block_words):
    item = "One two three four five six seven eight nine ten ELEVEN"
    rest = "some é words of its own that nobody else has written down before today"
    docs = [(1, f"{rest}; {item.upper()}. {rest}", "x", "y", 0), (2, item, "", "", 0), (3, rest, "", "", 0), (4, None, "", "", 0), (5, f"{item} {rest}", "", "", 0)]
    got = remove_benchmark(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string"), block_words=block_words)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: f"{rest}; . {rest}", 3: rest, 4: None, 5: f" {rest}"}
