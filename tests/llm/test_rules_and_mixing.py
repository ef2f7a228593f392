"""The operators built from DataFrame functions alone, against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlake.llm.host_rules import host_rules
from postlake.llm.mixing import mix_sources, mixed_texts
from postlake.llm.url_rules import judge_urls

from .rows import SCHEMA, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(words, n=8):
    runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    often = Counter(runs)
    return len({i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(n)})


def test_host_rules_measures(spark):
    rows = odd_documents()
    got = {r["doc_id"]: r for r in host_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc_id]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated(words))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_bad_hosts_take_their_documents_with_them(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 == 0 else "junk", "en", "bad", 1) for i in range(200)]
    rows += [(1000 + i, good if i % 20 else "junk", "en", f"good{i % 9}", 1) for i in range(400)] + [(5000, "junk", "en", "tiny", 1), (5001, good, "en", "tiny", 1)]
    kept = {r["doc_id"] for r in host_rules(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert not kept & set(range(200))  # nine of ten fail there
    assert {1000 + i for i in range(400) if i % 20} <= kept
    assert 5001 in kept  # one failure of two says little about a host


def test_repeated_lines_count_against_a_host(spark):
    line = lambda name: " ".join(f"{name}w{k}" for k in range(6))
    text = lambda i, again: "\n".join(line(f"d{i}l{k}") + ("\n" + line("same") if again else "") for k in range(50))
    rows = [(i, text(i, i < 20), "en", "echo" if i < 20 else "plain", 1) for i in range(40)]
    got = host_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r["base_failed"] for r in got) and {r["doc_id"] for r in got if r["kept"]} == set(range(20, 40))


def targets(sizes, weights=(3, 1, 2), share=1.5):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level >= 2 * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in free}
        out |= {s: 2.0 * sizes[s] for s in over}
        left, free = left - sum(2 * sizes[s] for s in over), free - over
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_budgets(spark, seed):
    rows = odd_documents(seed)
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA)  # some rows repeat
    mixed = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    want = targets(sizes)
    for r in mixed:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    assert all(abs(taken[s] - t) <= 0.5 for s, t in want.items())
    key = lambda rs: sorted((r["doc_id"], r["taken"]) for r in rs)
    assert key(mixed) == key(mix_sources(docs.repartition(5)).collect())
    texts = mixed_texts(mix_sources(docs)).collect()
    assert sum(len(WORD.findall(r["text"])) for r in texts) == sum(taken.values())
    originals = defaultdict(set)
    for r in rows:
        originals[r[0]].add(r[1])
    assert all(any(t.startswith(r["text"]) for t in originals[r["doc_id"]]) for r in texts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mix_sources(none).collect() == [] and host_rules(none).collect() == []


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"), ("odd.org", "/a", "block")]


def test_urls_against_every_rule(spark):
    r = random.Random(3)
    hosts = ["example.com", "WWW.example.com", "a.www.Example.com", "x.net", "net", "com", "notexample.com", "example.com:80", "odd.org", "", ".com", "a..net"]
    urls = [f"{s}{h}{p}{q}" for s in ("http://", "ftp://", "") for h in hosts for p in ("", "/", "/en", "/en/", "/en/x.html", "/es/1", "/fr/", "/abc", "/EN/") for q in ("", "?a=://b/", "#x")]
    urls = r.sample(urls, 400) + [None, "", "://", "no scheme.com/", "http:///en/", urls[5], urls[5]]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {x["page_id"]: x for x in judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        rest = u.split("://", 1)[1] if u and "://" in u else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host) :])[0], host.lower()
        fits = [(len(h), len(p), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits, default=(0, 0, "allow", None))
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, want[3], want[2]), u
