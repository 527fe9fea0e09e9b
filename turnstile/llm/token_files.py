"""Token ids of documents in compressed files that give single documents quickly.

All files share one zstandard dictionary, trained on the serialized ids of a sample, and each
document is compressed on its own with it. A file is laid out as

    magic, 8 bytes | SHA-256 of the dictionary, 32 bytes | compressed documents |
    index: (end of the document in the file, number of ids, doc_id, 1 if doc_id isn't null) as 64-bit numbers |
    start of the index and number of documents, 64-bit

Numbers are little-endian; ids are stored in two bytes where the vocabulary allows, else four.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import saved, table
from turnstile.session import scratch_path

MAGIC = {2: b"TOKIDS2\n", 4: b"TOKIDS4\n"}
#: Words whose ids a task remembers before it forgets those that it hasn't met for as many other words.
KNOWN_WORDS = 400_000


class WordEncoder:
    """Encodes texts by their words, which the tokenizer treats alone anyway, and remembers frequent ones."""

    def __init__(self, tokenizer: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.width = 2 if max(self.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16 else 4
        self.end = end_id.to_bytes(self.width, "little")
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}

    def serialize(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of each text, closed by the end id."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.earlier = {"": b""}, self.known
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        met = {w for p in parts for w in p if w not in self.known}
        self.known.update((w, self.earlier[w]) for w in met if w in self.earlier)
        new = [w for w in met if w not in self.earlier]
        kind = f"<u{self.width}"
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, kind).tobytes()
        return [b"".join(map(self.known.__getitem__, p)) + self.end for p in parts]


@lru_cache(maxsize=1)
def _shared_encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that run one after the other in a Python worker."""
    return WordEncoder(tokenizer, end_id)


def train_dictionary(documents: DataFrame, encoder: WordEncoder, sample_rows: int = 1000, size: int = 1 << 16) -> bytes:
    """A dictionary from the ids of at most ``sample_rows`` texts, drawn by hash; empty if there is too little to learn."""
    sample = documents.where("text is not null").select("text").orderBy(F.xxhash64("text"), "text").limit(sample_rows).toArrow()["text"].to_pylist()
    # Long texts would fill the dictionary alone, so samples are pieces of a few kilobytes.
    pieces = [ids[i : i + 4096] for ids in encoder.serialize(sample) for i in range(0, min(len(ids), 1 << 16), 4096)]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, pieces)) // 8), pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(raw: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(raw)} if raw else {}


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2, level: int = 3) -> DataFrame:
    """Encode all texts, write them in ascending order of ``doc_id`` and return the list of files.

    ``tokenizer`` is the JSON of a tokenizer. Null texts count as empty; rows without ``doc_id``
    come first, and rows that repeat one stay side by side. The folder has to be new. A file
    appears under its name when it is complete, so a repeated task leaves no half of one.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    raw = train_dictionary(rows, WordEncoder(tokenizer, end_id))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary") as out:
        out.write(raw)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        encoder, press = _shared_encoder(tokenizer, end_id), zstandard.ZstdCompressor(level=level, **_dictionary(raw))
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}"
        index, at, out = [], 40, None
        for batch in batches:
            out = out or _begun(store, f"{path}/.{name}-{task.taskAttemptId()}", encoder.width, raw)
            for low in range(0, len(batch), 512):
                part = batch.slice(low, 512)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.serialize(part.column("text").to_pylist()), strict=True):
                    block = press.compress(ids)
                    out.write(block)
                    at += len(block)
                    index.append((at, len(ids) // encoder.width, doc_id or 0, doc_id is not None))
        if out:
            out.write(np.array(index, "<i8").reshape(-1, 4).tobytes() + np.array([at, len(index)], "<i8").tobytes())
            out.close()
            store.move(f"{path}/.{name}-{task.taskAttemptId()}", f"{path}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "n_documents": [len(index)], "n_tokens": [sum(x[1] for x in index)]})

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return saved(ordered.mapInArrow(write, "file string, n_documents long, n_tokens long"), "token_file_list")


def _begun(store: fs.FileSystem, path: str, width: int, raw: bytes) -> pa.NativeFile:
    out = store.open_output_stream(path)
    out.write(MAGIC[width] + hashlib.sha256(raw).digest())
    return out


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, store: fs.FileSystem, path: str, raw: bytes) -> None:
        self.file = store.open_input_file(path)
        head = self.file.read_at(40, 0)
        if head[8:] != hashlib.sha256(raw).digest():
            raise ValueError(f"{path} was written with another dictionary")
        self.width = {m: w for w, m in MAGIC.items()}[head[:8]]
        size = self.file.size()
        start, n = np.frombuffer(self.file.read_at(16, size - 16), "<i8").tolist()
        self.index = np.frombuffer(self.file.read_at(32 * n, start), "<i8").reshape(n, 4)
        self.starts = np.concatenate([[40], self.index[:-1, 0]]) if n else np.zeros(0, int)
        self.press = zstandard.ZstdDecompressor(**_dictionary(raw))

    def ids(self, place: int) -> np.ndarray:
        start, end = int(self.starts[place]), int(self.index[place, 0])
        return np.frombuffer(self.press.decompress(self.file.read_at(end - start, start)), f"<u{self.width}")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the listed files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is over ids as
    little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{path}/dictionary") as f:
            raw = f.read()
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist(), strict=True):
                tokens = TokenFile(store, f"{path}/{name}", raw)
                n = tokens.index[:, 1]
                sums = [zlib.crc32(tokens.ids(k).astype("<u4").tobytes()) for k in range(len(n))]
                ids = pa.array(tokens.index[:, 2], mask=tokens.index[:, 3] == 0)
                yield pa.RecordBatch.from_arrays([ids, pa.array(before + np.cumsum(n) - n), pa.array(n), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file goes through the running sum, not one per document.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = files.withColumn("before", before).repartition(max(1, files.count()), "file")
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents with the tokenizer ``word_bpe_49k.json`` of TOKENIZER_DIR and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = scratch_path(spark, "token_files")
    return read_token_files(write_token_files(table(spark, data_dir, "documents"), folder, tokenizer), folder)
