"""Token files: texts as token ids in compact binary files, and back.

Ids are ranked by how often the corpus has them, so that the commonest 256 take one byte and, with
vocabularies of up to 65,536 ids, all others two. A file is a row of blocks. Each block has a header, its documents'
ids and lengths, then control bytes (two bits for each token: its number of bytes less one) apart from the
bytes of the ranks. A table of 256 rows, one for each control byte, decodes a block with numpy alone.

    block:  8 int64 numbers: mark, documents, tokens, bytes of ranks, and four that are zero
            document ids (int64, 0 where null), whether each is null (bytes), lengths (int64)
            control bytes, bytes of ranks
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.tables import stored
from postlake.llm.words import WordHasher
from postlake.session import run_dir

MARK = 0x31534E454B4F54
BLOCK_TOKENS = 1 << 20

# Where a text may be cut without changing its tokens: at blanks, and between an ASCII letter or digit and an ASCII sign.
# Apostrophes and non-ASCII characters stay with both neighbours.
PIECES = np.full(256, 2, np.uint8)
PIECES[[9, 10, 11, 12, 13, 32]] = 0
PIECES[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
PIECES[[39, *range(128, 256)]] = 3

_SIZES = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.uint8)


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and bytes of unsigned 32-bit numbers."""
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    fours = np.zeros(-(-len(code) // 4) * 4, np.uint8)
    fours[: len(code)] = code
    return (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8), data


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    size = _SIZES[control].reshape(-1)[:n]
    at = np.cumsum(size, dtype=np.int64) - size
    out = data[at].astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        out[more] |= data[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


class TextEncoder:
    """Token ids of whole texts.

    Where the tokenizer drops blanks and case, texts are cut into pieces that no token crosses, and each distinct
    piece is encoded once and remembered. Other tokenizers get every text as a whole.
    """

    def __init__(self, path: str, remember: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.cut, self.remember = Tokenizer.from_file(path), WordHasher(PIECES), remember
        self._forget()
        whole = self.tokenizer.encode("Ab cd,\n efghijk", add_special_tokens=False).ids
        self.by_piece = whole == [i for p in ("ab", "cd", ",", "efghijk") for i in self._piece_ids([p])[0]]

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(self.remember + 1, np.int64)

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Lower-case ASCII words go straight to the model, as nothing before it changes them."""
        plain = [p.isascii() and p.isalpha() for p in pieces]
        rest = iter(self.tokenizer.encode_batch_fast([p for p, direct in zip(pieces, plain) if not direct], add_special_tokens=False))
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(p)] if direct else next(rest).ids for p, direct in zip(pieces, plain)]

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        found = self._piece_ids(pieces)
        k, sizes = len(self.place), np.fromiter(map(len, found), np.int64, len(found))
        self.ends[k + 1 : k + 1 + len(found)] = self.ends[k] + np.cumsum(sizes)
        a, b = int(self.ends[k]), int(self.ends[k + len(found)])
        if b > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(b, np.uint32)])
        self.ids[a:b] = [i for ids in found for i in ids]
        self.place.update(zip(hashes, range(k, k + len(found))))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.by_piece:
            whole = self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)
            return [np.array(e.ids, np.uint32) for e in whole]
        w = self.cut(texts)
        special = np.flatnonzero((w.data[:-1] == 60) & (w.data[1:] == 124)) if len(w.data) else []  # "<|" begins special tokens
        whole = set((np.searchsorted(w.offsets, special, "right") - 1).tolist())
        distinct, first, which = np.unique(w.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.place) + len(keys) > self.remember:
            self._forget()
            if len(keys) > self.remember:
                self.ends = np.zeros(len(keys) + 1, np.int64)
        new = [i for i, k in enumerate(keys) if k not in self.place]
        data = w.data.tobytes()
        for i in range(0, len(new), 4096):
            part = new[i : i + 4096]
            self._learn([keys[j] for j in part], [data[w.start[first[j]] : w.end[first[j]]].decode() for j in part])
        k = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))[which]
        size = self.ends[k + 1] - self.ends[k]
        until = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.ends[k] - until[:-1], size) + np.arange(until[-1])]
        out = np.split(ids, until[w.first[1:-1]])[: len(texts)]
        for d in whole:
            out[d] = np.array(self.tokenizer.encode(texts[d].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(1)
def _encoder(path: str) -> TextEncoder:
    """One for each Python worker, which runs many tasks."""
    return TextEncoder(path)


def _encoding(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                ids = [np.append(x, np.uint32(end_id)).astype("<u4") for x in encode(batch["text"])]
                control, data = zip(*map(pack, ids))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array([c.tobytes() for c in control], pa.binary()), pa.array([d.tobytes() for d in data], pa.binary())],
                    ["doc_id", "n_tokens", "control", "data"],
                )

    return run


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 512):
            found = np.bincount(np.concatenate([_row_ids(batch, row) for row in range(at, min(at + 512, len(batch)))]))
            if len(found) > len(total):
                total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
            total[: len(found)] += found
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])


def _row_ids(batch: pa.RecordBatch, row: int) -> np.ndarray:
    control, data = (np.frombuffer(batch[c][row].as_buffer(), np.uint8) for c in ("control", "data"))
    return unpack(control, data, batch["n_tokens"][row].as_py())


def _writing(folder: str, rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        shard, docs, tokens, sizes = TaskContext.get().partitionId(), [], [], []
        name, out, total, waiting = f"{shard:06d}-{uuid.uuid4().hex}.tokens", None, 0, 0  # a task that runs again writes another file

        def flush() -> None:
            ids = rank[np.concatenate(tokens)]
            control, data = pack(ids)
            out.write(np.array([MARK, len(docs), len(ids), len(data), 0, 0, 0, 0], "<i8").tobytes())
            out.write(np.array([d or 0 for d in docs], "<i8").tobytes() + bytes(d is None for d in docs) + np.array(sizes, "<i8").tobytes())
            out.write(control.tobytes())
            out.write(data.tobytes())
            docs.clear(), tokens.clear(), sizes.clear()

        for batch in batches:
            out = out or fs.open_output_stream(f"{root}/{name}")
            for row, doc in enumerate(batch["doc_id"].to_pylist()):
                ids = _row_ids(batch, row)
                docs.append(doc), tokens.append(ids), sizes.append(len(ids))
                total, waiting = total + len(ids), waiting + len(ids)
                if waiting >= BLOCK_TOKENS:
                    flush()
                    waiting = 0
        if out:
            if docs:
                flush()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([name]), pa.array([total], pa.int64())], ["shard", "file", "n_tokens"])

    return run


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> str:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``doc_id``; returns the folder.

    ``folder`` is a URI or path that all executors reach (by default, a new one in the shared folder). It gets the
    token files, ``files`` (a table that lists them in order) and ``ranks`` (the token id of each rank). A null text
    has no tokens but the end. Null ids come first; repeated ones stay apart, in the order of their tokens. Only files
    that ``files`` lists count: a task that is run again leaves its first attempt's file behind, unlisted.
    """
    spark = docs.sparkSession
    folder = (folder or run_dir(spark, "tokens")).rstrip("/")
    schema = "doc_id bigint, n_tokens bigint, control binary, data binary"
    encoded = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encoding(tokenizer, end_id), schema), "token-ids")
    counts = encoded.mapInArrow(_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = np.array(counts.orderBy(F.desc("n"), "id").select("id").toArrow()["id"].to_pylist(), np.int64)  # one row per token id at most
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame(pa.table({"rank": pa.array(range(len(by_rank)), pa.int64()), "id": pa.array(by_rank)})).coalesce(1).write.parquet(f"{folder}/ranks")
    fs, root = pyarrow.fs.FileSystem.from_uri(_uri(folder))
    fs.create_dir(root, recursive=True)
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "data", "control")
    ordered.mapInArrow(_writing(_uri(folder), rank), "shard bigint, file string, n_tokens bigint").write.parquet(f"{folder}/files")
    return folder


def _uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"


def read_block(stream, ids: np.ndarray) -> tuple[list[int | None], np.ndarray, np.ndarray] | None:
    """The next block of a token file: document ids, lengths, and all token ids; None at the end."""
    head = np.frombuffer(stream.read(64), "<i8")
    if not len(head):
        return None
    if head[0] != MARK:
        raise ValueError("not a token file")
    n_docs, n_tokens, n_data = map(int, head[1:4])
    docs = np.frombuffer(stream.read(8 * n_docs), "<i8").tolist()
    missing = stream.read(n_docs)
    sizes = np.frombuffer(stream.read(8 * n_docs), "<i8")
    control = np.frombuffer(stream.read(-(-n_tokens // 4)), np.uint8)
    ranks = unpack(control, np.frombuffer(stream.read(n_data), np.uint8), n_tokens)
    return [None if m else d for d, m in zip(docs, missing)], sizes, ids[ranks]


def token_digests(spark, folder: str) -> DataFrame:
    """Reads token files back: per document where it starts in the corpus, its length and the CRC-32 of its ids."""
    files = spark.read.parquet(f"{folder}/files")
    ids = np.array(spark.read.parquet(f"{folder}/ranks").orderBy("rank").select("id").toArrow()["id"].to_pylist(), "<u4")
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("begin"))
    uri = _uri(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, at in zip(batch["file"].to_pylist(), batch["begin"].to_pylist()):
                with fs.open_input_stream(f"{root}/{name}") as stream:
                    while block := read_block(stream, ids):
                        docs, sizes, tokens = block
                        ends = np.cumsum(sizes)
                        crc = [zlib.crc32(tokens[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(at + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                        at += int(ends[-1])

    return placed.repartition(max(files.count(), 1)).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
