"""Near-duplicate texts by SimHash fingerprints, found with pigeonring filtering.

1. A text's fingerprint has a bit set where more than half of its shingles' hashes have it set.
2. The 64 bits are a ring of SEGMENTS segments. If two fingerprints differ in at most ``distance`` bits, then from
   some segment on, every chain of consecutive segments stays within its proportional share of those differences.
   The first segments of such a chain have no difference to spend: fingerprints that agree in them meet.
3. Of those that meet, the longer chains are checked against their budgets, and the whole ring last.
4. Where many fingerprints agree in the same segments, pairs would grow with their square. These fingerprints meet
   at the numbers one bit away instead: two differ in at most two bits exactly if they share one, and no number has
   more than 65 fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.components import components
from postlake.llm.runs import sorted_runs
from postlake.llm.tables import stored

WORDS = 3  # in a shingle
SEED = 42  # of the shingles' hashes
SEGMENTS = 16
WIDTH = 64 // SEGMENTS
CROWD = 64  # fingerprints with equal segments, beyond which pairs aren't compared
DISTANCE = 2


def fingerprint(text: bytes) -> int:
    """SimHash of a text in UTF-8: A-Z in lower case, words parted by ASCII white space; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[: max(len(words) - WORDS + 1, 1)]
    ends = ends[min(WORDS, len(words)) - 1 :] - 1
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), 1 << 16):
        pieces = zip(starts[i : i + (1 << 16)].tolist(), ends[i : i + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pieces], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py() or b"") for t in texts), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])


def budget(length: int, distance: int) -> int:
    """How many differences a chain of so many segments may have."""
    return length * distance // SEGMENTS


def _turned(prints: np.ndarray, start: int) -> np.ndarray:
    """Fingerprints as read from segment ``start`` of the ring."""
    turn = np.uint64(WIDTH * start)
    return prints << turn | prints >> (np.uint64(64) - turn) if start else prints


def _chains(distance: int):
    """Each fingerprint once for every start on the ring, with the segments in which it must agree from there."""
    equal = WIDTH * sum(budget(n, distance) == 0 for n in range(1, SEGMENTS + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            for start in range(SEGMENTS):
                chain = _turned(prints, start) >> np.uint64(64 - equal) | np.uint64(start << equal)
                yield pa.RecordBatch.from_arrays([pa.array(chain.view(np.int64)), batch["print"]], ["chain", "print"])

    return run, equal


def _compared(distance: int, equal: int):
    """Pairs (a, b) of a chain's fingerprints that keep all budgets."""
    # of all lengths with the same budget, the longest is the strictest
    longest = [max(n for n in range(1, SEGMENTS + 1) if budget(n, distance) == b) for b in range(1, distance + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in sorted_runs(batches, ["chain"]):
            chain, prints = table["chain"].to_numpy(), table["print"].to_numpy().view(np.uint64)
            turned = np.zeros_like(prints)
            for start in range(SEGMENTS):
                here = chain >> equal == start
                turned[here] = _turned(prints[here], start)
            first, apart = np.arange(len(chain)), 0
            while len(first):
                apart += 1
                first = first[first + apart < len(chain)]
                first = first[chain[first] == chain[first + apart]]
                near, differ = first, turned[first] ^ turned[first + apart]
                for n in longest:
                    kept = np.bitwise_count(differ >> np.uint64(64 - WIDTH * n)) <= budget(n, distance)
                    near, differ = near[kept], differ[kept]
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(prints[i].view(np.int64)) for i in (near, near + apart)], ["a", "b"])

    return run


def near_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints in ``prints`` (print, each once) that differ in at most DISTANCE bits.

    Every two such fingerprints are linked, directly or through others.
    """
    by_chain, equal = _chains(DISTANCE)
    chains = prints.mapInArrow(by_chain, "chain long, print long")
    shared = chains.groupBy("chain").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = stored(chains.join(shared, "chain"), "chains")
    few = met.filter(F.col("n") <= CROWD).select("chain", "print").repartition("chain").sortWithinPartitions("chain")
    pairs = few.mapInArrow(_compared(DISTANCE, equal), "a long, b long")
    around = F.array(F.col("print"), *(F.col("print").bitwiseXOR(F.lit((1 << b) - (1 << 64 if b == 63 else 0))) for b in range(64)))
    crowded = met.filter(F.col("n") > CROWD).select("print").distinct().select("print", F.explode(around).alias("near"))
    meeting = crowded.select(F.col("print").alias("a"), F.min("print").over(Window.partitionBy("near")).alias("b"))  # 65 rows at most
    return pairs.union(meeting.filter("a <> b"))


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, ``print`` (the fingerprint, as a signed number) and component_id for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over fingerprints with at most DISTANCE different bits.
    Null and empty texts, and those of white space only, have fingerprint 0 and are linked like any other. Rows that
    repeat a doc_id are kept; rows without one are too, and get a component_id if a linked row has an id.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "first-documents")
    groups = components(near_prints(first.select("print"))).withColumnRenamed("node", "print")
    grouped = first.join(groups, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(least, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")
