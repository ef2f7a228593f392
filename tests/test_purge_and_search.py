"""Deletions in all stores, and the search index, against plain versions."""

import json
import math
import unicodedata
from collections import Counter

import pytest

from postlake.plans import purge, search
from postlake.plans.keyed_load import clean_landing
from postlake.sources.tables import read_table

STORES = ("source_posts", "landing_objects", "keyed_posts", "stream_store")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_purge(spark, data_root, scratch):
    source, objects, keyed, appended = (read_table(spark, f"{data_root}/odd", t) for t in STORES)
    # made up: sources forget a part of their posts
    source = source.filter("coalesce(hash(unique_id) % 4, 1) <> 0")
    known = {r["unique_id"] for r in source.collect()}
    report = purge.purge(source, objects, keyed, appended, f"{scratch}/once")
    owner = {r["object_key"]: r["unique_id"] for r in purge.object_owners(objects).collect()}
    assert {r["unique_id"] for r in clean_landing(objects)[0].collect()} <= set(owner.values())
    before = {"landing": [owner[o["object_key"]] for o in objects.collect()], "keyed": [r["unique_id"] for r in keyed.collect()], "append": [r["unique_id"] for r in appended.collect()]}
    want = [(s, k, n, k not in known) for s, ids in before.items() for k, n in Counter(i for i in ids if i is not None).items()]
    assert _rows(report) == sorted(want, key=repr) and {w[3] for w in want} == {True, False}
    left = [spark.read.parquet(f"{scratch}/once/{s}") for s in ("landing", "keyed", "append")]
    assert _rows(left[2]) == _rows(appended.filter(appended.unique_id.isNull() | appended.unique_id.isin(list(known))))
    assert _rows(left[0]) == sorted((tuple(o) for o in objects.collect() if owner[o["object_key"]] in known), key=repr)
    assert purge.purge(source, *left, f"{scratch}/twice").filter("removed").count() == 0


@pytest.mark.parametrize("folder", ["odd", "none"])
def test_search_index(spark, data_root, scratch, folder):
    posts = read_table(spark, f"{data_root}/odd", "keyed_posts")
    odd = [("x1", "Ｆｕｌｌ ﬁne é́ ́ İstanbul ΣΑΣ x_y 12³", None, '["a b", 5, null, "C"]'), ("x2", None, None, "[NaN]"), ("x3", None, "...", '{"a": "b"}'), ("x4", None, None, None)]
    posts = posts.select("unique_id", "title", "description", "tag_list").union(spark.createDataFrame(odd, "a string, b string, c string, d string"))
    posts = posts if folder == "odd" else posts.limit(0)
    found = {}
    for key, title, description, tags in map(tuple, posts.collect()):
        try:
            parsed = json.loads(tags.replace("NaN", "?")) if tags else tags
        except ValueError:
            parsed = None
        texts = [title, description, *([t for t in parsed if isinstance(t, str)] if isinstance(parsed, list) else [tags])]
        words = []
        for text in texts:
            run = ""
            for c in unicodedata.normalize("NFKC", text or "").lower() + " ":
                if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
                    run += c
                else:
                    words += [run] if any(unicodedata.category(x)[0] != "M" for x in run) else []
                    run = ""
        if words:
            found[key] = Counter(words)
    have = Counter(t for c in found.values() for t in c)
    mean = sum(c.total() for c in found.values()) / max(len(found), 1)
    want = {}
    for key, c in found.items():
        for t, f in c.items():
            n = have[t]
            want[t, key] = (f, n, math.log(1 + (len(found) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * c.total() / mean)))
    got = {(r["term"], r["unique_id"]): tuple(r)[2:] for r in search.search_index(posts, scratch).collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)
