"""Benchmark decontamination: find and remove test items that leaked into training texts.

The normalised test items form one generalised suffix automaton. Training words stream through it, and its
state says how long a run of words, ending here, occurs in some item. Wherever that length reaches the
window, the window's words are hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.llm.tables import stored
from postlake.llm.words import ALPHANUMERIC, WordHasher, Words, shingles

WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
HITS = "hits struct<n_words:bigint,n_hit:bigint,spans:array<struct<first_word:bigint,end_word:bigint,begin:bigint,end:bigint>>,items:array<string>>"


class ItemAutomaton:
    """The suffix automaton of several word sequences, with the items that each window belongs to."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 16, bool)  # by the first bits of a word's hash
        self.maybe[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True
        self.shortest = min([window, *(len(w) for _, w in items)])
        self.length, self.link, self.next = [0], [-1], [{}]
        numbered = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in numbered:
            last = 0
            for c in words:
                last = self._extend(last, c)
        n = len(self.length)
        self.top = list(range(n))  # the state that holds the last `window` words of a longer match
        for v in sorted(range(1, n), key=self.length.__getitem__):
            if self.length[self.link[v]] >= window:
                self.top[v] = self.top[self.link[v]]
        self.whole: dict[int, list[tuple[int, str]]] = {}  # items shorter than a window, by state
        self.items: dict[int, set[str]] = {}
        self.above = [0] * n
        for name, words in numbered:
            for _, v, size in self._states(words):
                if size >= window:
                    self.items.setdefault(self.top[v], set()).add(name)
            if len(words) < window:
                self.whole.setdefault(v, []).append((len(words), name))
        for v in sorted(range(1, n), key=self.length.__getitem__):  # nearest state at or above v that ends a short item
            self.above[v] = v if v in self.whole else self.above[self.link[v]]

    def _extend(self, last: int, c: int) -> int:
        length, link, move = self.length, self.link, self.next
        if c in move[last]:
            q = move[last][c]
            return q if length[q] == length[last] + 1 else self._split(last, c, q)
        length.append(length[last] + 1), link.append(0), move.append({})
        new, p = len(length) - 1, last
        while p >= 0 and c not in move[p]:
            move[p][c] = new
            p = link[p]
        if p >= 0:
            q = move[p][c]
            link[new] = q if length[q] == length[p] + 1 else self._split(p, c, q)
        return new

    def _split(self, p: int, c: int, q: int) -> int:
        length, link, move = self.length, self.link, self.next
        length.append(length[p] + 1), link.append(link[q]), move.append(dict(move[q]))
        copy = link[q] = len(length) - 1
        while p >= 0 and move[p].get(c) == q:
            move[p][c] = copy
            p = link[p]
        return copy

    def _states(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: its position, the state, and how many words up to here occur in an item."""
        length, link, move = self.length, self.link, self.next
        v = size = 0
        for i, c in enumerate(words):
            while v and c not in move[v]:
                v = link[v]
                size = length[v]
            if c in move[v]:
                v, size = move[v][c], size + 1
            yield i, v, size

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        if len(self.vocabulary):
            at = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
            out[at] = np.where(self.vocabulary[place] == hashes[at], place, -1)
        return out

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """First word, end and items of every window found."""
        for i, v, size in self._states(words):
            if size >= self.window:
                yield i + 1 - self.window, i + 1, self.items[self.top[v]]
            s = self.above[v]
            while s:
                for n, name in self.whole[s]:
                    if s != v or n <= size:
                        yield i + 1 - n, i + 1, (name,)
                s = self.above[self.link[s]]


def _merged(spans: Iterable[tuple[int, ...]]) -> list[list[int]]:
    """Spans (first, end and, if given, first and end byte) without overlaps; those that touch become one."""
    out: list[list[int]] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            out[-1][1::2] = map(max, out[-1][1::2], span[1::2])
        else:
            out.append(list(span))
    return out


_SPAN = ("first_word", "end_word", "begin", "end")
_SPANS = pa.list_(pa.struct([(k, pa.int64()) for k in _SPAN]))
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])


def _matcher(automaton: ItemAutomaton, keep: list[str]):
    """Columns ``keep`` of Arrow batches, and an automaton's findings as ``hits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = WordHasher(ALPHANUMERIC)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                words = cut(batch["text"])
                numbers = automaton.numbers(words.hashes)
                known = np.concatenate([[0], numbers >= 0, [0]]).astype(np.int8)
                known_to = np.diff(known)
                begins, ends = np.flatnonzero(known_to == 1), np.flatnonzero(known_to == -1)
                long = ends - begins >= automaton.shortest  # a run may cross documents; it is cut below
                spans: dict[int, list[tuple[int, int]]] = {}
                items: dict[int, set[str]] = {}
                for a, b in zip(begins[long].tolist(), ends[long].tolist()):
                    d = int(np.searchsorted(words.first, a, "right")) - 1
                    while a < b:
                        end = min(b, int(words.first[d + 1]))
                        for i, j, names in automaton.hits(numbers[a:end].tolist()):
                            spans.setdefault(d, []).append((a + i - int(words.first[d]), a + j - int(words.first[d])))
                            items.setdefault(d, set()).update(names)
                        a, d = end, d + 1
                rows = []
                for d, count in enumerate(np.diff(words.first).tolist()):
                    runs, base, zero = _merged(spans.get(d, [])), int(words.first[d]), int(words.offsets[d])
                    placed = [dict(zip(_SPAN, (a, b, int(words.start[base + a]) - zero, int(words.end[base + b - 1]) - zero))) for a, b in runs]
                    rows.append({"n_words": count, "n_hit": sum(b - a for a, b in runs), "spans": placed, "items": sorted(items.get(d, ()))})
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(rows, _FOUND)], [*keep, "hits"])

    return run


def _windows(window: int):
    """Length and hash of every window of the items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = WordHasher(ALPHANUMERIC)
        for batch in batches:
            words = cut(batch["text"])
            size = np.minimum(np.diff(words.first), window)
            for n in np.unique(size[size > 0]).tolist():
                hashes, first = shingles(words, n)
                hashes = hashes[np.repeat(size == n, np.diff(first))]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), n)), pa.array(hashes.view(np.int64))], ["n", "hash"])

    return run


def _holding(known: np.ndarray, lengths: list[int]):
    """The texts that hold a window whose hash is in ``known``, which is sorted."""
    bits = max(16, len(known).bit_length() + 4)
    maybe = np.zeros(1 << bits, bool)  # spares most windows the search
    maybe[(known >> np.uint64(64 - bits)).astype(np.int64)] = True

    def holds(words: Words) -> np.ndarray:
        out = np.zeros(len(words.first) - 1, bool)
        for n in lengths:
            hashes, first = shingles(words, n)
            at = np.flatnonzero(maybe[(hashes >> np.uint64(64 - bits)).astype(np.int64)])
            at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
            out[np.searchsorted(first, at, "right") - 1] = True
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = WordHasher(ALPHANUMERIC)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                yield batch.filter(pa.array(holds(cut(batch["text"]))))

    return run


def _texts_with_windows(docs: DataFrame, items: DataFrame, window: int, at_once: int = 4_000_000) -> DataFrame:
    """The different texts (key, text) of ``docs`` that hold a window of ``items``; one reading for ``at_once`` windows."""
    windows = stored(items.select("text").mapInArrow(_windows(window), "n long, hash long").distinct(), "benchmark-windows")
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())  # at most `window` of them
    texts, readings = docs.select(F.md5("text").alias("key"), "text"), -(-windows.count() // at_once)
    found = texts.limit(0)
    for reading in range(readings):
        known = windows.filter(F.pmod("hash", F.lit(readings)) == reading).select("hash").toArrow()["hash"].to_numpy()
        some = texts.mapInArrow(_holding(np.sort(known.view(np.uint64)), lengths), "key string, text string")
        found = found.union(stored(some.dropDuplicates(["key"]), "benchmark-texts"))
    return found.dropDuplicates(["key"]) if readings > 1 else found


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What several automata found in one text, as one finding."""
    for batch in batches:
        spans = [_merged(tuple(s[k] for k in _SPAN) for part in parts for s in part) for parts in batch["spans"].to_pylist()]
        items = [sorted({name for part in parts for name in part}) for parts in batch["items"].to_pylist()]
        columns = [batch["key"], pa.array([sum(b - a for a, b, *_ in s) for s in spans], pa.int64())]
        columns += [pa.array([[dict(zip(_SPAN, s)) for s in own] for own in spans], _SPANS), pa.array(items, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n_hit", "spans", "items"])


def _automaton(items: DataFrame, window: int) -> ItemAutomaton:
    part = items.toArrow()
    words = WordHasher(ALPHANUMERIC)(part["text"])
    return ItemAutomaton(((n, words.hashes[a:b]) for n, a, b in zip(part["name"].to_pylist(), words.first, words.first[1:])), window)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = 10, block_words: int = 100_000) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``hits``: words, hit words, the spans they form and the items found.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters, A-Z in lower case. An item of
    fewer than ``window`` words counts where it occurs as a whole. A null text has no words, an item without id is
    named by the empty string, and a column ``hits`` of the input is replaced. Spans have word positions and the
    bytes of the text they cover.

    Benchmarks of over ``block_words`` words run in blocks of about that size, so that the automaton sent to the tasks
    stays small. The corpus isn't read for each block then, only the texts that hold the hash of some item's window;
    what all blocks found in a text is joined back to its documents once.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    hits = StructType.fromDDL(HITS).fields
    if size <= block_words:
        return docs.mapInArrow(_matcher(_automaton(texts, window), keep), StructType([docs.schema[c] for c in keep] + hits))
    some, blocks = _texts_with_windows(docs, texts, window), -(-size // block_words)
    found = None
    for block in range(blocks):
        automaton = _automaton(texts.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block), window)
        own = some.mapInArrow(_matcher(automaton, ["key"]), StructType([some.schema["key"], *hits])).filter("hits.n_hit > 0")
        own = stored(own.select("key", "hits.spans", "hits.items"), "benchmark-hits")
        found = found.union(own) if found else own
    found = found.groupBy("key").agg(F.collect_list("spans").alias("spans"), F.collect_list("items").alias("items"))  # one of each block
    kind = hits[0].dataType
    found = found.mapInArrow(_united, StructType([some.schema["key"], *kind.fields[1:]]))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("own"), F.md5("text").alias("key"), n_words.alias("n_words"))
    all_hits = F.struct("n_words", F.coalesce("n_hit", F.lit(0)), F.coalesce("spans", F.array()), F.coalesce("items", F.array()))
    return own.join(found, "key", "left").select("own.*", all_hits.cast(kind).alias("hits"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, block_words: int = 100_000) -> DataFrame:
    """``docs`` without the passages of ``benchmark``; documents that are mostly such passages go as a whole."""
    found = benchmark_hits(docs, benchmark, [c for c in docs.columns if c != "hits"], window, block_words)
    spans, data = F.col("hits.spans"), F.encode("text", "UTF-8")

    def between(i):
        begin = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, i)["begin"], F.octet_length("text"))
        return F.decode(F.substring(data, (begin + 1).cast("int"), (end - begin).cast("int")), "UTF-8")

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), between), "")
    clean = F.col("hits.n_hit") <= F.lit(max_coverage) * F.col("hits.n_words")
    return found.filter(clean).withColumn("text", F.when(F.size(spans) > 0, rest).otherwise(F.col("text"))).drop("hits")
