"""Near-duplicate documents: an exact Jaccard join of shingle sets over count vectors.

A set's shingles are hashed into groups, and the numbers of shingles per group are its point. Two sets share
at most the sum of the smaller coordinates, so an R-tree over points finds all sets that may be similar enough; only
those are compared shingle by shingle.

One tree over a corpus would be neither small nor selective, so trees are built where similar sets must meet. In
any common order of shingles, two similar sets share one of the first few of each (the prefix). Each shingle
found in several prefixes gives a run of sets, and runs of the same sets count once. Rare shingles come
first in the order, so runs are short unless their sets really are alike. Such clusters are joined first by
comparing each set with the first of its run; trees then search only between clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlake.llm.components import components
from postlake.llm.filters import id_filter, passes
from postlake.llm.runs import sorted_runs
from postlake.llm.tables import stored
from postlake.llm.words import WordHasher, mix, shingles

GROUPS = 128
SHINGLE = 5
#: Sets are similar if 100 * shared >= PERCENT * united, which is (100 + PERCENT) * shared >= PERCENT * (sum of sizes).
PERCENT = 75
#: Sets of more shingles are compared by whole hashes; below, 32 bits make less than one pair in a hundred share one too many.
LONG = 6_500


def _sets(batch: pa.RecordBatch, cut: WordHasher) -> Iterator[np.ndarray]:
    hashes, first = shingles(cut(batch["text"]), SHINGLE)
    return (np.unique(hashes[a:b]) for a, b in zip(first, first[1:]))


def _name(shingle_set: np.ndarray) -> int:
    """A set's own hash; equal sets are one node of the graph."""
    name = int(mix(shingle_set ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)) + 31 * int(mix(shingle_set).sum(dtype=np.uint64))
    return (name + (1 << 63)) % (1 << 64) - (1 << 63)


def _packed(shingle_set: np.ndarray) -> bytes:
    """Shingles by group, a byte each. Large sets have more groups, about one for two shingles; GROUPS at least."""
    bits = max(GROUPS.bit_length(), len(shingle_set).bit_length()) - 1
    return np.bincount((shingle_set >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes()


def _folded(packed: bytes, groups: int = GROUPS) -> np.ndarray:
    """The same counts for fewer groups; each is a sum over neighbours."""
    return np.frombuffer(packed, np.uint8).reshape(groups, -1).sum(1, dtype=np.uint32)


def _unpacked(rows: list[bytes]) -> np.ndarray:
    if all(len(r) == GROUPS for r in rows):
        return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, GROUPS)
    return np.stack([_folded(r) for r in rows])


def _shared_at_most(packed: list[bytes], a: np.ndarray, b: np.ndarray, at_once: int = 1 << 22) -> np.ndarray:
    """How many shingles the sets in rows ``a`` and ``b`` can share, pair by pair, by the finest counts that both have."""
    groups = np.array([min(len(packed[x]), len(packed[y])) for x, y in zip(a.tolist(), b.tolist())], np.int64)
    out = np.zeros(len(a), np.int64)
    for g in np.unique(groups).tolist():
        pairs = np.flatnonzero(groups == g)
        for i in range(0, len(pairs), max(1, at_once // g)):
            some = pairs[i : i + max(1, at_once // g)]
            rows, which = np.unique(np.concatenate([a[some], b[some]]), return_inverse=True)
            counts = np.stack([_folded(packed[x], g) for x in rows.tolist()])
            out[some] = np.minimum(counts[which[: len(some)]], counts[which[len(some) :]]).sum(1)
    return out


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and name, and the set's count vector.

    Rows without these name shingles that three or more of some thousand documents share, and how many do.
    """
    names = ["doc_id", "n", "node", "point", "shingle", "times"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def common() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(seen), return_counts=True)
        rows = int((n > 2).sum())
        return pa.RecordBatch.from_arrays([*(pa.nulls(rows, k) for k in kinds[:4]), pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2])], names)

    cut, seen, size = WordHasher(), [np.zeros(0, np.uint64)], 0
    for batch in _slices(batches):
        sets = list(_sets(batch, cut))
        columns = [[len(s) for s in sets], [_name(s) if len(s) else None for s in sets], [_packed(s) for s in sets]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds[1:])), *(pa.nulls(len(sets), k) for k in kinds[4:])], names)
        seen += sets
        size += sum(map(len, sets))
        if size > 1_000_000:
            yield common()
            seen, size = [np.zeros(0, np.uint64)], 0
    yield common()


def _prefixes(common: np.ndarray, weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = WordHasher(), set()
        for batch in _slices(batches):
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for s in _sets(batch, cut):
                name = _name(s)
                if len(s) and name not in seen:  # copies within a task count once
                    seen.add(name)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                        s = s[np.argsort(np.where(common[at] == s, weight[at], 0), kind="stable")]
                    keys.append(s[: len(s) - -(-PERCENT * len(s) // 100) + 1])
                    nodes.append(np.full(len(keys[-1]), name))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["shingle", "node"])

    return run


def _may_link(shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (100 + PERCENT) * shared >= PERCENT * sizes


class CountTree:
    """An R-tree over count vectors; boxes keep their upper corner and the size of their smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, width: int = 16):
        slab = np.argsort(np.argsort(sizes, kind="stable"), kind="stable") // max(width, int(len(sizes) ** 0.5))
        self.order = np.lexsort((points[:, points.var(0).argmax()], slab))
        self.width, self.levels = width, [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > width:
            top, least = self.levels[-1]
            at = np.arange(0, len(least), width)
            self.levels.append((np.maximum.reduceat(top, at), np.minimum.reduceat(least, at)))

    def search(self, points: np.ndarray, sizes: np.ndarray, at_once: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs (query, set) whose summed coordinate minima allow a link, and these sums' shares of both sizes."""
        boxes = len(self.levels[-1][1])
        todo = [(len(self.levels) - 1, np.repeat(np.arange(len(sizes)), boxes), np.tile(np.arange(boxes), len(sizes)))]
        while todo:
            level, query, box = todo.pop()
            if len(query) > at_once:
                todo += [(level, query[i : i + at_once], box[i : i + at_once]) for i in range(0, len(query), at_once)]
                continue
            top, least = self.levels[level]
            shared, both = np.minimum(points[query], top[box]).sum(1, dtype=np.int64), sizes[query] + least[box]
            fits = _may_link(shared, both)
            query, box = query[fits], box[fits]
            if not level:
                yield query, self.order[box], (shared / both)[fits]
            elif len(query):
                below = box[:, None] * self.width + np.arange(self.width)
                real = below < len(self.levels[level - 1][1])
                todo.append((level - 1, np.repeat(query, self.width)[real.ravel()], below[real]))


def _between_clusters(table: pa.Table, a: int, b: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows ``a`` to ``b`` in different clusters that may link, and their shares; all sets but the largest cluster's are looked up."""
    cluster, sizes, part = (table[c].slice(a, b - a).to_numpy() for c in ("cluster", "n", "part"))
    _, which, count = np.unique(cluster, return_inverse=True, return_counts=True)
    if len(count) < 2:
        return
    alone, packed = table["alone"][a].as_py(), table["point"].slice(a, b - a).to_pylist()
    points, ask = _unpacked(packed), np.flatnonzero(which != count.argmax())
    for q, s, share in CountTree(points, sizes).search(points[ask], sizes[ask]):
        q = ask[q]
        new = (cluster[q] != cluster[s]) & ((part[q] != part[s]) | alone)
        q, s, share = q[new], s[new], share[new]
        large = np.flatnonzero(np.minimum(sizes[q], sizes[s]) > 2 * GROUPS)  # these have finer counts
        share[large] = _shared_at_most(packed, q[large], s[large]) / (sizes[q] + sizes[s])[large]
        fits = _may_link(share + 1e-12, np.ones(len(share)))
        yield a + q[fits], a + s[fits], share[fits]


def _best(pairs: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set on either side, the pair that may share most."""
    keep = np.zeros(len(pairs), bool)
    for own in (0, 1):
        order = np.lexsort((pairs[:, 1 - own], -share, pairs[:, own]))
        x = pairs[order, own]
        keep[order[np.diff(x, prepend=-1) != 0]] = True
    return pairs[keep], share[keep]


def _node_pairs(table: pa.Table, rows: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.sort(table["node"].to_numpy()[np.concatenate([np.zeros((0, 2), np.int64), *rows])], 1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each run's possible links between clusters, the likeliest of each set. A set without one has no possible link."""
    for table, at in sorted_runs(batches, ["run", "cell"]):
        found = []
        for a, b in zip(at.tolist(), at[1:].tolist()):
            pairs, shares = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
            for q, s, share in _between_clusters(table, a, b):
                best = _best(np.stack([q, s], 1), share)  # the best of all are among the best of each part
                pairs.append(best[0])
                shares.append(best[1])
            found.append(_best(np.concatenate(pairs), np.concatenate(shares))[0])
        yield _node_pairs(table, found)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the clusters of each run, compared shingle by shingle; clusters that a link has joined are one from then on."""
    for table, at in sorted_runs(batches, ["run", "cell"]):
        cluster, sizes = table["cluster"].to_numpy().copy(), table["n"].to_numpy()
        short, whole = ((x.values.to_numpy(), x.offsets.to_numpy()) for x in (table[c].combine_chunks() for c in ("shingles", "whole")))
        found = []
        for a, b in zip(at.tolist(), at[1:].tolist()):
            own = cluster[a:b]
            for q, s, share in _between_clusters(table, a, b):
                order = np.argsort(-share, kind="stable")
                for x, y in zip(q[order].tolist(), s[order].tolist()):
                    if cluster[x] == cluster[y]:
                        continue
                    values, begin = whole if all(whole[1][i] < whole[1][i + 1] for i in (x, y)) else short
                    shared = len(np.intersect1d(values[begin[x] : begin[x + 1]], values[begin[y] : begin[y + 1]], assume_unique=True))
                    if _may_link(shared, sizes[x] + sizes[y]):
                        found.append(np.array([[x, y]]))
                        own[own == cluster[x]] = cluster[y]
        yield _node_pairs(table, found)


def _wanted_sets(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = WordHasher(), set()
        for batch in _slices(batches):
            found = {}
            for s in _sets(batch, cut):
                name = _name(s)
                if len(s) and name not in seen and passes(wanted, np.array([name]))[0]:
                    seen.add(name)
                    found[name] = s
            sets = found.values()
            short = [np.unique(s.astype(np.uint32)).view(np.int32) if PERCENT * len(s) <= 100 * LONG else [] for s in sets]
            whole = [s.view(np.int64) if len(s) > LONG else [] for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(short, pa.list_(pa.int32())), pa.array(whole, pa.list_(pa.int64()))], ["node", "shingles", "whole"])

    return run


def _shingle_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets of the nodes in ``pairs``, made anew from the texts.

    ``shingles`` has 32 bits of each hash, ``whole`` all 64. Long sets have the latter, and the former too only if
    a set that isn't long can be similar to them.

    A filter of fixed size picks them in the tasks that read the texts; the join after it is exact, however full
    the filter is.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    sets = docs.select("text").mapInArrow(_wanted_sets(id_filter(nodes)), "node long, shingles array<int>, whole array<long>").dropDuplicates(["node"])
    return stored(sets.join(nodes.distinct(), "node", "left_semi"), "shingle-sets")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets really are similar."""
    left, right = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"{k}_short"), F.col("whole").alias(f"{k}_whole")) for k in "ab")

    def alike(kind: str):
        a, b = f"a_{kind}", f"b_{kind}"
        return (100 + PERCENT) * F.size(F.array_intersect(a, b)).cast("long") >= PERCENT * (F.size(a) + F.size(b))

    similar = F.when((F.size("a_whole") > 0) & (F.size("b_whole") > 0), alike("whole")).otherwise(alike("short"))
    return stored(pairs.join(left, "a").join(right, "b").filter(similar).select("a", "b"), "links")


def _bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        own = np.arange(len(batch))
        shared = _shared_at_most(batch["a_point"].to_pylist() + batch["b_point"].to_pylist(), own, own + len(batch))
        fits = _may_link(shared, batch["a_n"].to_numpy() + batch["b_n"].to_numpy())
        yield pa.RecordBatch.from_arrays([batch[c].filter(pa.array(fits)) for c in "ab"], ["a", "b"])


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose count vectors allow a link."""
    for k in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(k), F.col("n").alias(f"{k}_n"), F.col("point").alias(f"{k}_point")), k)
    return stored(pairs.mapInArrow(_bound, "a long, b long"), "pairs")


def _cells(runs: DataFrame, links: DataFrame, sets: DataFrame, split: float) -> DataFrame:
    """The runs that hold several clusters, sorted, with the columns of ``sets``; long runs are cut into parts, and a cell has two parts.

    Cells are cut once more where their sets' sizes leave a gap that no link can cross; what then holds one cluster only goes.
    """
    member = runs.join(components(links), "node", "left").select("run", "node", "n", F.coalesce("component", "node").alias("cluster"))
    several = member.groupBy("run").agg(F.min("cluster").alias("x"), F.max("cluster").alias("y"), F.count("*").alias("members")).filter("x < y")
    parts = F.ceil(F.col("members") / split)
    cells = member.join(several, "run").withColumns({"part": F.pmod(F.xxhash64("node"), parts), "parts": parts})
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = cells.withColumn("cell", F.least("part", "other") * F.col("parts") + F.greatest("part", "other"))
    cells = cells.withColumn("alone", F.col("part") == F.col("other"))  # a part searched by itself
    by_size = Window.partitionBy("run", "cell").orderBy("n")  # a cell has two parts at most, so these windows are bounded
    cells = cells.withColumn("gap", F.coalesce(100 * F.lag("n").over(by_size) < PERCENT * F.col("n"), F.lit(False)).cast("long"))
    # sizes grow by a third at each gap, so there are fewer than 128
    cells = cells.withColumn("cell", 128 * F.col("cell") + F.sum("gap").over(by_size))
    own = Window.partitionBy("run", "cell")
    cells = cells.withColumns({"x": F.min("cluster").over(own), "y": F.max("cluster").over(own)}).filter("x < y")
    wide = cells.select("run", "cell", "node", "n", "cluster", "part", "alone").join(sets.drop("n"), "node")
    return wide.repartition("run", "cell").sortWithinPartitions("run", "cell")


def near_duplicates(docs: DataFrame, split: int = 20_000) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    A set holds the distinct runs of five words (A-Z in lower case), or the whole text if it has fewer. Sets link if
    they share 75% of what they unite; ``component_id`` is the smallest doc_id that links lead to. A text without words,
    or null, is linked with nothing. Runs of more than ``split`` sets are searched in cells that pair up their parts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    read = stored(docs.mapInArrow(_points, "doc_id long, n long, node long, point binary, shingle long, times long"), "points")
    points = read.filter("n is not null").select("doc_id", "n", "node", "point")
    # the order only decides how short runs are, not what is found; so a list of fixed length will do
    common = read.filter("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("n")).orderBy(F.desc("n"), "shingle").limit(200_000).toArrow()
    names = common["shingle"].to_numpy().view(np.uint64)
    by_name = np.argsort(names)
    weight = np.log2(common["n"].to_numpy()[by_name].astype(float) + 1).astype(np.int64)

    prefixes = docs.select("text").mapInArrow(_prefixes(names[by_name], weight), "shingle long, node long")
    together = Window.partitionBy("shingle")
    runs = prefixes.withColumns({"run": F.bit_xor(F.xxhash64("node")).over(together), "least": F.min("node").over(together), "most": F.max("node").over(together)})
    runs = runs.filter("least < most").groupBy(F.xxhash64("run", "least", "most").alias("run"), "node").agg(F.count("*").alias("shingles"))
    sets = stored(points.filter("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("point").alias("point")), "sets")
    runs = stored(runs.join(sets.select("node", "n"), "node"), "runs")

    # clusters: every set against the head of its runs with which it shares most of its prefix
    heads = runs.groupBy("run").agg(F.min("node").alias("b"))
    stars = runs.join(heads, "run").filter("node <> b").groupBy("node", "b").agg(F.sum("shingles").alias("shingles"))
    stars = stars.groupBy("node").agg(F.max(F.struct("shingles", "b")).alias("head")).select(F.col("node").alias("a"), "head.b")
    pairs = _possible(stars, sets)
    links = _linked(pairs, _shingle_sets(docs, pairs))

    # what may still link one cluster with another: twice the likeliest pair of each set, then all that are left
    shingle_sets, tested = None, pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    for _ in range(2):
        likely = stored(_cells(runs, links, sets, split).mapInArrow(_likeliest, "a long, b long").distinct(), "pairs")
        # clusters only grow, so a set that may link with no other cluster now never will
        able = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        runs, sets = stored(runs.join(able, "node", "left_semi"), "runs"), stored(sets.join(able, "node", "left_semi"), "sets")
        shingle_sets = shingle_sets or _shingle_sets(docs, likely)
        links = links.union(_linked(likely.join(tested, ["a", "b"], "left_anti"), shingle_sets))
        tested = tested.union(likely)
    # runs are smaller here, since each set comes with its shingles
    rest = _cells(runs, links, sets.join(shingle_sets, "node"), split / 4)
    links = links.union(stored(rest.mapInArrow(_verified, "a long, b long"), "links"))

    groups = points.join(components(links), "node", "left").select("doc_id", "n", F.coalesce("component", "node").alias("key"))
    first = groups.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    return groups.join(first, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a near duplicate of smaller id stands for.

    Rows that repeat an id stay or go together; rows without id stay.
    """
    gone = near_duplicates(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
