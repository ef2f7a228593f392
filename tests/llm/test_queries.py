"""The corpus queries, column by column, and the whole pipeline, over small made-up tables with odd rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postlake.llm import queries
from postlake.llm.tables import stored

from .rows import SCHEMA, odd_documents

ITEMS = [("i1", "again and again we say it so again and again we"), ("i2", "The sun"), ("i3", None), ("i4", "!?"), ("i2", "the SUN, the moon " * 3)]
URLS = ["http://a.com/x?y=/en/", "https://WWW.Example.com/en/1", "http://example.com/en/", "http://b.example.com/en", "ftp://s.net/es/?", "http://net/fr/", "//x", None, "", "http://", "http://a.org#/es/"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = odd_documents() + [(900, "x" * 450 + "é" * 10, "en", "a", 1), (901, "y" + "x" * 450, "en", "a", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(i, i % 3 > 0, i % 50 == 1) for i in range(0, 120, 2)], "doc_id long, quality boolean, toxic boolean").selectExpr("doc_id", "int(quality) quality", "int(toxic) toxic").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(i, u, f"<p>Page {i}</p>") for i, u in enumerate(URLS)], "page_id long, url string, html string").write.parquet(f"{out}/pages.parquet")
    return out


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in queries.documents(spark, folder).collect()}


def test_repeated_bytes(spark, folder):
    data = {i: t.encode() for i, t in texts(spark, folder).items()}
    places = {}
    for i, d in data.items():
        for at in range(len(d) - 399):
            places.setdefault(d[at : at + 400], []).append((i, at))
    hit = {i: np.zeros(len(d) + 2, bool) for i, d in data.items()}
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            hit[i][at + 1 : at + 401] = True
    want = {}
    for i, d in data.items():
        gone = hit[i][1:-1]
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        want[i] = (len(d), int(gone.sum()), int((hit[i][1:] > hit[i][:-1]).sum()), hashlib.sha256(kept).hexdigest())
    assert rows_of(queries.repeated_bytes(spark, folder)) == want and any(w[1] for w in want.values())


def test_benchmark_leaks(spark, folder):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in ITEMS:
        words = cut(text)
        for at in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    want = {}
    for i, text in texts(spark, folder).items():
        words, hit, items = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        want[i] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert rows_of(queries.benchmark_leaks(spark, folder)) == want


def test_token_corpus(spark, folder):
    tokenizer, start, want = Tokenizer.from_file(queries.tokenizer_path()), 0, {}
    for i, text in sorted(texts(spark, folder).items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(queries.token_corpus(spark, folder)) == want


def test_url_verdicts_and_page_texts(spark, folder):
    want = {
        0: ("a.com", "/x", "com/", "allow"),
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("example.com", "/en/", "example.com/en/", "block"),
        3: ("b.example.com", "/en", "com/", "allow"),
        4: ("s.net", "/es/", "net/es/", "block"),
        5: ("net", "/fr/", "net/fr/", "block"),
        10: ("a.org", "", None, "allow"),
    }
    got = rows_of(queries.url_verdicts(spark, folder))
    assert got == {i: want.get(i, ("", "", None, "allow")) for i in range(len(URLS))}
    assert rows_of(queries.page_texts(spark, folder)) == {i: (u, f"Page {i}", len(f"Page {i}")) for i, u in enumerate(URLS)}


def test_groups_by_fingerprint_and_by_shingles(spark, folder):
    found = queries.fingerprint_groups(spark, folder)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) and r["component_id"] <= r["doc_id"] for r in found.collect())
    shingles = {}
    for i, text in texts(spark, folder).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in shingles}
    for _ in shingles:
        before = dict(group)
        for i, a in shingles.items():
            group[i] = min([group[i], *(group[j] for j, b in shingles.items() if a and 100 * len(a & b) >= 75 * len(a | b))])
        if group == before:
            break
    assert rows_of(queries.similar_documents(spark, folder)) == {i: (len(s), group[i]) for i, s in shingles.items()}


def test_columns_that_clash_stay(spark, folder):
    """Columns with the names that operators once used inside come through unchanged."""
    docs = queries.documents(spark, folder).selectExpr("*", "doc_id as _begin", "doc_id as found", "doc_id as _key")
    mixed = queries.mixing.mix_sources(docs)
    assert mixed.filter("_begin <> doc_id or found <> doc_id or _key <> doc_id").count() == 0 and mixed.count() == docs.count()
    pages = spark.read.parquet(f"{folder}/pages.parquet").selectExpr("page_id", "url", "page_id as found")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    assert queries.url_rules.judge_urls(pages, rules).filter("found = page_id").count() == len(URLS)


def test_pipeline(spark, folder, tmp_path):
    docs = queries.documents(spark, folder)
    for k, rows in enumerate((docs.union(docs.limit(30)), docs.limit(0), docs.filter("text is null or trim(text) = ''"))):
        out = f"{tmp_path}/{k}"
        rows.write.parquet(f"{out}/documents.parquet")
        for t in ("labels", "benchmark"):
            os.symlink(f"{folder}/{t}.parquet", f"{out}/{t}.parquet")
        at = spark.read.parquet(f"{out}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES:
            before, at = at, stored(stage(spark, at, out), name)
            if name != "tokens":
                assert at.columns == corpus_pipeline.COLUMNS, name
                assert at.join(before, "doc_id", "left_anti").filter("doc_id is not null").count() == 0
            if name == "near_duplicates" and k == 0:
                assert 0 < at.count() < before.count()
        assert at.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        assert (at.count() > 0) == (k == 0) or k == 2
