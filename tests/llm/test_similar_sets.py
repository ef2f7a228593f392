"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from postlake.llm import similar_sets
from postlake.llm.similar_sets import CountTree, _packed, _shared_at_most, keep_representatives, near_duplicates

from .rows import SCHEMA, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def groups(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    ids, label = sorted(sets), {i: i for i in sets}
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    return sorted((i, len(sets[i]), label[i]) for i in ids)


def clusters(seed):
    """Made-up texts: near copies of a few originals, each with some words changed, and passages in common."""
    r = random.Random(seed)
    new = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    passage, rows = new(40), []
    for n in (5, 6, 12, 60, 200, 300):
        base = new(n)
        for _ in range(25):
            w = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 4, 8]) * n // 100 + r.choice([0, 0, 1])):
                w[r.randrange(len(w))] = "changed" + str(r.randrange(99))
            rows.append(" ".join(w[: len(w) - r.choice([0, 0, n // 10])]))
    rows += [" ".join([*new(r.choice([5, 10, 30])), *passage, *new(5)]) for _ in range(40)]
    r.shuffle(rows)
    return [(i, t, "en", "s", 1) for i, t in enumerate(rows)]


@pytest.mark.parametrize("split, long", [(20_000, 6_500), (7, 50)])
def test_groups_against_all_pairs(spark, monkeypatch, split, long):
    monkeypatch.setattr(similar_sets, "LONG", long)
    rows = clusters(split) + [(1000 + r[0], *r[1:]) for r in odd_documents()]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), split=split).collect()
    assert sorted(map(tuple, got)) == groups(rows)


def test_very_long_documents_at_the_limit(spark):
    """Made-up texts of 42,000 words each: one pair shares just over 75% of its shingles, the other just under."""

    def text(begin, end):
        return " ".join(f"n{i}" for i in range(begin, end))

    n = 42_000  # with k words cut off at either end, two texts share n - 4 - k of n - 4 + k shingles
    rows = []
    for i, k in enumerate((5999, 6000)):
        a = 1_000_000 * (i + 1)
        rows += [(10 * i, text(a, a + n), "en", "s", 1), (10 * i + 1, text(a + k, a + n + k), "en", "s", 1)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(0, n - 4, 0), (1, n - 4, 0), (10, n - 4, 10), (11, n - 4, 11)]


def test_one_document_of_each_group_stays(spark):
    rows = clusters(3)
    kept = keep_representatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({c for *_, c in groups(rows)})
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_finds_all_that_the_bound_allows():
    r = np.random.default_rng(1)
    points = r.poisson(r.choice([0.2, 1, 2], 700)[:, None], (700, 128)).astype("<u4")
    sizes = points.sum(1).astype(np.int64)
    got = {p for q, s, _ in CountTree(points, sizes).search(points[:90], sizes[:90], 1000) for p in zip(q.tolist(), s.tolist())}
    shared = np.minimum(points[:90, None], points[None]).sum(2, dtype=np.int64)
    assert got == set(map(tuple, np.argwhere(175 * shared >= 75 * (sizes[:90, None] + sizes))))


def test_counts_of_sets_of_any_size_bound_what_they_share():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 64, 6_000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 90, 300, 301, 2_500, 5_000, 5_000)]
    a, b = (x.ravel() for x in np.indices((len(sets), len(sets))))
    bounds = _shared_at_most([_packed(s) for s in sets], a, b, at_once=3_000)
    for x, y, bound in zip(a, b, bounds):
        assert len(np.intersect1d(sets[x], sets[y])) <= bound <= min(len(sets[x]), len(sets[y]))
