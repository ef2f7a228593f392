"""Fingerprints and their groups against plain versions that compare everything."""

import random

import xxhash
from hypothesis import given
from hypothesis import strategies as st

from postlake.llm import simhash

from .rows import SCHEMA, odd_documents


def plain_fingerprint(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable id of each id, over all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            least = min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    return group


@given(st.text(alphabet=st.sampled_from("aBÉ中 \t\n\x0b\x1c\x85\xa0."), max_size=40))
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_groups_of_odd_documents(spark):
    rows = odd_documents()
    got = simhash.similar_fingerprints(spark.createDataFrame(rows + rows[:3], SCHEMA).withColumnRenamed("lang", "print")).collect()
    prints = {r[0]: plain_fingerprint(r[1] or "") for r in rows}
    want = plain_groups(prints)
    assert len(got) == len(rows) + 3
    assert all((r["print"] % 2**64, r["component_id"]) == (prints[r["doc_id"]], want[r["doc_id"]]) for r in got)
    assert simhash.similar_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []


def test_links_of_near_and_crowded_fingerprints(spark):
    r = random.Random(3)
    flip = lambda p, n: p ^ sum(1 << b for b in r.sample(range(64), n))
    centre = r.getrandbits(64)
    crowd = {flip(centre, r.randrange(1, 5)) for _ in range(300)}  # agree in most segments
    alone = [r.getrandbits(64) for _ in range(200)]
    prints = sorted(crowd | set(alone) | {flip(p, r.choice([1, 2, 3])) for p in alone} | {0, 1 << 63, (1 << 64) - 1})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = {(x["a"] % 2**64, x["b"] % 2**64) for x in simhash.near_prints(spark.createDataFrame(signed, "print long")).collect()}
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        assert (a ^ b).bit_count() <= 2
        group[max(top(a), top(b))] = min(top(a), top(b))
    assert {p: top(p) for p in prints} == plain_groups({p: p for p in prints})
