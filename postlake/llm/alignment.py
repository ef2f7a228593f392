"""How the tokens of two tokenizers lie over each other in the same texts.

The first is a byte-level BPE of the tokenizers library, the second a sentencepiece model with byte fallback. Both
report where each token lies in the text. Where a token's reported span is as long as its own bytes, the span gives
the cut; tokens that share a character, such as the bytes of an emoji, are cut by their decoded bytes in between.

No token of either reaches from one word into the blank before the next, so a text is a sequence of pieces that each
begin with a blank. Each different piece is encoded and aligned once, and a text's result is that of its pieces in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlake.llm.tables import stored

TOGETHER = 2000  # pieces that are encoded in one go
REMEMBERED = 400_000  # different pieces in a task's memory
BROADCAST_PAIRS = 4_000_000  # id pairs, about 200 MB
ROWS = 512  # texts whose links are counted at a time
_UNEVEN = re.compile(r"\A |\s | \Z")
_CUT = re.compile(r"(?<=\S)(?= (?!\Z))")


def byte_level_bytes(token: str) -> bytes:
    """The bytes that a byte-level vocabulary writes as printable characters."""
    return bytes(_byte_letters()[c] for c in token)


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    # printable bytes stand for themselves, the others for the characters from 256 on
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()


def exact_ends(begin: np.ndarray, end: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes: at the end of their span if that is as long as the token, else by their sizes since."""
    before = np.concatenate([[0], end[:-1]])
    sure = (end - begin == size) & (begin == before)
    at = np.maximum.accumulate(np.where(sure, np.arange(len(end)), -1))
    total = np.cumsum(size)
    return np.where(at >= 0, end[at] + total - total[at], total)


class Aligned(NamedTuple):
    """Pieces of text; ``first[i]:first[i + 1]`` are the links of piece ``i``."""

    counts: np.ndarray  # tokens of the first and of the second tokenizer and groups, one row a piece
    groups: list[str]
    links: np.ndarray
    first: np.ndarray


class Aligner:
    """Aligns pieces of text, and remembers them."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        vocabulary = sorted(self.a.get_vocab(with_added_tokens=True).items(), key=lambda v: v[1])
        letters = _byte_letters()
        self.a_bytes = {i: byte_level_bytes(t) if all(c in letters for c in t) else t.encode() for t, i in vocabulary}
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        whole = any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(self.b.get_piece_size()))
        self.cut = (lambda text: [text]) if whole else self._pieces
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.counts = np.zeros((0, 3), np.int64)
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """``text`` cut before blanks between a word and more text; each piece is given without its first blank."""
        if _UNEVEN.search(text):
            return [p[1:] for p in _CUT.split(" " + text)]
        return text.split(" ")

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the pieces that aren't known."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list(dict.fromkeys(p for t in texts for p in t if p not in self.known))
        joined = [p for p in new if p and not p[-1].isspace()]  # others would run into the next one's blank
        parts = [joined[i : i + TOGETHER] for i in range(0, len(joined), TOGETHER)]
        results = [r for part in parts for r in self._align(part)]
        results += [r for p in new if not p or p[-1].isspace() for r in self._align([p])]
        for r, pieces in zip(results, self._grouped(results, joined, [p for p in new if not p or p[-1].isspace()])):
            self.known.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces))))
            self.groups += r.groups
        if results:
            self.counts = np.concatenate([self.counts, *(r.counts for r in results)])
            self.links = np.concatenate([self.links, *(r.links for r in results)])
            sizes = np.concatenate([np.diff(r.first) for r in results])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    @staticmethod
    def _grouped(results: list[Aligned], *pieces: list[str]) -> Iterator[list[str]]:
        """The pieces that each result has, in order."""
        flat, at = [p for part in pieces for p in part], 0
        for r in results:
            yield flat[at : at + len(r.groups)]
            at += len(r.groups)

    def _align(self, pieces: list[str]) -> list[Aligned]:
        """Pieces aligned as one text; if its bytes don't come back from the tokens, each alone."""
        text = " " + " ".join(pieces)
        data = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        spans = self.b.encode(text[1:], return_type="proto").pieces if text != " " else []
        b = np.array([p.id for p in spans], np.int64)
        if b"".join(map(self.a_bytes.get, a.tolist())) != data or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            if len(pieces) > 1:
                return [r for p in pieces for r in self._align([p])]
            return [Aligned(np.full((1, 3), -1), [""], np.zeros(0, np.int64), np.zeros(2, np.int64))]
        # the first library counts characters, the second the bytes of the text without its first blank
        letters = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        a_end = exact_ends(letters[offsets[:, 0]], letters[offsets[:, 1]], self.a_sizes[a])
        begin, end = (np.array([getattr(p, k) for p in spans], np.int64) + 1 for k in ("begin", "end"))
        begin[:1] = 0
        b_end = exact_ends(begin, end, self.b_sizes[b])
        return [self._linked(pieces, a, a_end, b, b_end)]

    def _linked(self, pieces: list[str], a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> Aligned:
        cuts = a_end[np.isin(a_end, b_end, assume_unique=True)]
        in_a, in_b = (np.searchsorted(e, cuts, "right").tolist() for e in (a_end, b_end))
        a_text, b_text = (list(map(str, x.tolist())) for x in (a, b))
        groups, i, j = [], 0, 0
        for k, m in zip(in_a, in_b):
            groups.append(f"{','.join(a_text[i:k])}|{','.join(b_text[j:m])}")
            i, j = k, m
        piece_end = np.cumsum([len(p.encode()) + 1 for p in pieces])
        ends = np.stack([np.searchsorted(e, piece_end, "right") for e in (a_end, b_end, cuts)], 1)
        per_piece = np.diff(ends, axis=0, prepend=np.zeros((1, 3), np.int64))
        at = [0, *ends[:, 2].tolist()]
        a_begin, b_begin = (np.concatenate([[0], e[:-1]]) for e in (a_end, b_end))
        low, high = np.searchsorted(b_end, a_begin, "right"), np.searchsorted(b_begin, a_end, "left")
        n = high - low
        links = np.repeat(a, n) * len(self.b_bytes) + b[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        first = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], ends[:, 0]])]
        return Aligned(per_piece, [";".join(groups[x:y]) for x, y in zip(at, at[1:])], links, first)


@lru_cache(maxsize=1)
def _aligner(byte_level_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_level_path, piece_path)


def _texts(byte_level_path: str, piece_path: str):
    """Each text's counts, the digest of its groups, and its different links with how often it has each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_path, piece_path)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                texts = [aligner.cut(t) if t else [] for t in batch["text"].to_pylist()]
                aligner.learn(texts)
                which = [np.fromiter(map(aligner.known.__getitem__, t), np.int64, len(t)) for t in texts]
                counts, digests = np.zeros((len(batch), 3), np.int64), [""] * len(batch)
                for i, w in enumerate(which):
                    found = aligner.counts[w]
                    if len(w) and (found >= 0).all():
                        counts[i] = found.sum(0)
                        digests[i] = hashlib.sha256(";".join(map(aligner.groups.__getitem__, w.tolist())).encode()).hexdigest()
                    else:
                        which[i] = w[:0]
                pieces, row = np.concatenate(which), np.repeat(np.arange(len(batch)), [len(w) for w in which])
                n = np.diff(aligner.first)[pieces]
                links = aligner.links[np.repeat(aligner.first[pieces] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                row = np.repeat(row, n)
                order = np.lexsort((links, row))
                links, row = links[order], row[order]
                new = np.flatnonzero(np.append(True, (links[1:] != links[:-1]) | (row[1:] != row[:-1]))) if len(links) else np.zeros(0, np.int64)
                times = np.diff(np.append(new, len(links)))
                lists = pa.array(np.searchsorted(row[new], np.arange(len(batch) + 1)).astype(np.int32))
                columns = [batch["doc_id"], *(pa.array(c) for c in counts.T), pa.array(np.bincount(row, minlength=len(batch))), pa.array(digests)]
                columns += [pa.ListArray.from_arrays(lists, pa.array(x)) for x in (links[new], times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])

    return run


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), how the tokens A of one tokenizer and B of the other meet.

    doc_id, n_a and n_b (tokens), n_groups (between neighbouring places where both have a token's end), n_links (pairs
    of an A and a B token with a common byte), n_best (links whose id pair is linked in as many texts as any pair of
    its A id), count_sum (over the links, the texts that have their pair) and groups_sha256 (of all groups' ids).
    Texts are encoded with a blank before them. Null and empty texts, and those that a tokenizer doesn't give back
    byte by byte, have no tokens. Repeated rows count each.
    """
    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>"
    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_texts(byte_level_path, piece_path), kinds)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = texts.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    a_id = F.floor(F.col("link") / F.lit(sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()))
    best = F.max("n").over(Window.partitionBy(a_id))  # an id meets at most the other vocabulary
    counts = stored(counts.select("link", "n", (F.col("n") == best).alias("best")), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = texts.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", F.col("l.links").alias("link"), F.col("l.times").cast("long").alias("times"))
    sums = links.join(counts, "link").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    some = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("n_best", "count_sum")}
    return texts.drop("links", "times").join(sums, "row", "left").withColumns(some).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
