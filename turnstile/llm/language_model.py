"""Texts scored by a bigram language model that is learned from the corpus and kept in Elias-Fano tries.

Documents are tokenised once into blocks. A block asks for each of its distinct words once, and
then for each of its distinct bigrams; the shards that answer count the words, or build a trie
of the bigrams, from the very same requests. So what is moved are distinct words and bigrams
per block, not tokens, and no part of the model has to fit in one place: both kinds of keys are
spread over shards by hash or range, a frequent word's successors too.

The probability of word w after h is (count(h, w) + K * p(w)) / (count(h) + K), where p is the
add-0.1 unigram probability. The tries hold the first part, count(h, w) / (count(h) + K), in one
byte. A document's first word follows the end token.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import saved, slices, table
from turnstile.llm.words import hash_words, mix

END = np.uint64(0x5851F42D4C957F2D)
#: Text per block, and distinct keys that a shard gets on average.
BLOCK_BYTES, SHARD_KEYS = 1 << 23, 1_000_000
#: Strength of the unigram model in the mixture.
BACKOFF = 5.0
_STEP, _LEAST = 0.04, -10.2


def _pack(values: np.ndarray, kind: str) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpack(raw: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), kind)


class EliasFano:
    """A growing sequence in about two bits a value more than the logarithm of its mean step.

    Low bits lie side by side in whole bytes; each high part is a one in a bit string, as many
    zeros in as it is large. Both are views of the buffer, which may be a memory map.
    """

    def __init__(self, buffer: memoryview, at: int = 0) -> None:
        self.n, self.shift, ones = struct.unpack_from("<QQQ", buffer, at)
        self.low = np.frombuffer(buffer, np.uint8, self.n * self.shift // 8, at + 24).reshape(self.n, -1) if self.shift else None
        self.high = np.frombuffer(buffer, np.uint8, ones, at + 24 + self.n * self.shift // 8)
        self.end = at + 24 + self.n * self.shift // 8 + ones

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        n = len(values)
        step = int(values[-1]) // n if n else 0
        shift = min(56, step.bit_length() // 8 * 8)
        low = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, : shift // 8].tobytes()
        bits = np.zeros((int(values[-1]) >> shift) + n if n else 0, bool)
        bits[(values >> np.uint64(shift)).astype(np.int64) + np.arange(n)] = True
        high = np.packbits(bits, bitorder="little").tobytes()
        return struct.pack("<QQQ", n, shift, len(high)) + low + high

    def values(self) -> np.ndarray:
        out = np.zeros((self.n, 8), np.uint8)
        if self.low is not None:
            out[:, : self.shift // 8] = self.low
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        return (out.view("<u8").ravel() | high.astype(np.uint64) << np.uint64(self.shift)).astype(np.int64)


class BigramTrie:
    """Two levels: contexts with monotone pointers, and their successors with quantised shares.

    A successor is stored relative to its context, as ``context's place * words + word``, which
    keeps the level growing and lets a search stay within one context.
    """

    def __init__(self, buffer: bytes | memoryview) -> None:
        view = memoryview(buffer)
        (self.words,) = struct.unpack_from("<Q", view)
        self.contexts = EliasFano(view, 8)
        self.pointers = EliasFano(view, self.contexts.end)
        self.successors = EliasFano(view, self.pointers.end)
        self.shares = np.frombuffer(view, np.uint8, self.successors.n, self.successors.end)

    @staticmethod
    def pack(contexts: np.ndarray, words: np.ndarray, shares: np.ndarray, n_words: int) -> bytes:
        """Bigrams must come in order; ``shares`` are probabilities above 0."""
        names, first = np.unique(contexts, return_index=True)
        place = np.searchsorted(names, contexts)
        levels = EliasFano.pack(names), EliasFano.pack(np.append(first, len(words))), EliasFano.pack(place * n_words + words)
        coded = np.clip(np.round((np.log10(shares) - _LEAST) / _STEP), 0, 254) + 1
        return struct.pack("<Q", n_words) + b"".join(levels) + coded.astype(np.uint8).tobytes()

    def look_up(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function of contexts and words that gives the coded share of each bigram, 0 if it has none."""
        names, pointers, successors = self.contexts.values(), self.pointers.values(), self.successors.values()

        def search(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
            if not len(names):
                return np.zeros(len(words), np.uint8)
            place = np.minimum(np.searchsorted(names, contexts), len(names) - 1)
            relative = place * self.words + words
            spot = np.minimum(np.searchsorted(successors, relative), pointers[place + 1] - 1)
            return np.where((names[place] == contexts) & (successors[spot] == relative), self.shares[spot], 0)

        return search


def share_of(coded: np.ndarray) -> np.ndarray:
    return np.where(coded > 0, 10.0 ** ((coded.astype(float) - 1) * _STEP + _LEAST), 0.0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of a few megabytes of text as places in the list of their distinct words."""
    number = TaskContext.get().partitionId() << 32
    for batch in slices(batches, "text", BLOCK_BYTES):
        words, bounds = hash_words(batch.column("text"))
        tokens = np.insert(words, bounds[1:], END)
        length = np.diff(bounds) + 1
        keys, local = np.unique(tokens, return_inverse=True)
        held = batch.column("held_out").to_numpy(zero_copy_only=False)
        counts = np.bincount(local[~np.repeat(held, length)], minlength=len(keys))
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in (_pack(held, "u1"), _pack(length, "<u4"), _pack(local, "<u4"), keys.tobytes(), _pack(counts, "<u4")))],
            ["block", "doc_ids", "held", "lengths", "tokens", "words", "counts"],
        )
        number += 1


def _ask_words(shards: int) -> Callable:
    """Split a block's sorted words by range; a shard's part keeps its order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                words, counts = np.frombuffer(words, np.uint64), _unpack(counts, "<u4")
                cuts = np.searchsorted(words, np.array([(s << 64) // shards for s in range(shards)], np.uint64)).tolist() + [len(words)]
                parts = [(s, block, words[a:b].tobytes(), _pack(counts[a:b], "<u4")) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*parts, strict=True), (pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["shard", "block", "words", "counts"])

    return run


def _answer_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Total counts of a shard's words, told to each block that asked, with the word's place in the shard."""
    asked = [np.frombuffer(x, np.uint64) for x in rows["words"]]
    names, place = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(place, np.concatenate([_unpack(x, "<u4") for x in rows["counts"]])).astype(np.int64)
    ends = np.cumsum([len(x) for x in asked])
    parts = np.split(place, ends[:-1])
    return pd.DataFrame({
        "block": rows["block"], "shard": rows["shard"], "places": [_pack(p, "<u4") for p in parts], "totals": [_pack(total[p], "<u8") for p in parts],
        "names": len(names), "seen": int((total > 0).sum()), "tokens": int(total.sum()),
    })


class _Block:
    """A block with global word numbers and counts, and its distinct bigrams by shard."""

    def __init__(self, row: dict, bases: list[int], shards: int) -> None:
        answers = sorted(row["words"], key=lambda a: a["shard"])
        numbers = np.concatenate([_unpack(a["places"], "<u4").astype(np.int64) + bases[a["shard"]] for a in answers])
        self.totals = np.concatenate([_unpack(a["totals"], "<u8").astype(np.int64) for a in answers])
        self.tokens = _unpack(row["tokens"], "<u4").astype(np.int64)
        self.lengths = _unpack(row["lengths"], "<u4").astype(np.int64)
        self.held = _unpack(row["held"], "u1").astype(bool)
        self.starts = np.cumsum(self.lengths) - self.lengths
        end = self.tokens[-1]
        before = np.concatenate([[end], self.tokens[:-1]])
        before[self.starts] = end
        # Distinct pairs in the order of shard, context number and word number.
        pairs, self.pair = np.unique(before * len(numbers) + self.tokens, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(numbers))
        a, b = numbers[self.context], numbers[self.word]
        shard = (mix((a << 32 | b).astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        self.order = np.lexsort((b, a, shard))
        self.numbers = a[self.order], b[self.order]
        self.cuts = np.searchsorted(shard[self.order], np.arange(shards + 1))


def _ask_bigrams(bases: list[int], shards: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
                block = _Block(row, bases, shards)
                counts = np.bincount(block.pair[~np.repeat(block.held, block.lengths)], minlength=len(block.order))[block.order]
                told = block.totals[block.context[block.order]]
                parts = []
                for s, (low, high) in enumerate(zip(block.cuts, block.cuts[1:], strict=False)):
                    if high > low:
                        contexts, first = np.unique(block.numbers[0][low:high], return_index=True)
                        sizes = np.diff(np.append(first, high - low))
                        parts.append((s, row["block"], _pack(np.diff(contexts, prepend=0), "<u4"), _pack(sizes, "<u4"), _pack(told[low:high][first], "<u8"), _pack(block.numbers[1][low:high], "<u4"), _pack(counts[low:high], "<u4")))
                kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 5)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*parts, strict=True), kinds, strict=True)], ["shard", "block", "contexts", "sizes", "totals", "words", "counts"])

    return run


def _answer_bigrams(n_words: int) -> Callable:
    """Build a shard's trie from all requests, answer them from it, and return it too, as block -1."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asked = []
        for contexts, sizes, totals, words in zip(rows["contexts"], rows["sizes"], rows["totals"], rows["words"], strict=True):
            sizes = _unpack(sizes, "<u4")
            asked.append((np.repeat(np.cumsum(_unpack(contexts, "<u4").astype(np.int64)), sizes), _unpack(words, "<u4").astype(np.int64), np.repeat(_unpack(totals, "<u8"), sizes)))
        contexts, words, totals = (np.concatenate([a[i] for a in asked]) for i in range(3))
        counts = np.concatenate([_unpack(x, "<u4") for x in rows["counts"]])
        known = np.flatnonzero(counts)
        pairs, first, place = np.unique(contexts[known] << 32 | words[known], return_index=True, return_inverse=True)
        share = np.bincount(place, counts[known]) / (totals[known][first] + BACKOFF) if len(known) else np.zeros(0)
        trie = BigramTrie.pack(pairs >> 32, pairs & 0xFFFFFFFF, share, n_words)
        search = BigramTrie(trie).look_up()
        answers = [_pack(search(a, b), "u1") for a, b, _ in asked]
        return pd.DataFrame({"block": [*rows["block"], -1], "shard": int(rows["shard"].iloc[0]), "shares": [*answers, trie]})

    return run


def _score(bases: list[int], shards: int, n_tokens: int, n_seen: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
                block = _Block(row, bases, shards)
                coded = np.empty(len(block.order), np.uint8)
                coded[block.order] = np.concatenate([_unpack(a["shares"], "u1") for a in sorted(row["bigrams"], key=lambda a: a["shard"])])
                single = (block.totals + 0.1) / (n_tokens + 0.1 * (n_seen + 1))
                both = share_of(coded) + BACKOFF / (block.totals[block.context] + BACKOFF) * single[block.word]
                per_text = lambda values: np.add.reduceat(values, block.starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(block.held), pa.array(block.lengths), pa.array(per_text((block.totals > 0).astype(np.int64)[block.tokens])),
                        pa.array(np.full(len(block.lengths), n_tokens)), pa.array(per_text(np.log10(single)[block.tokens])), pa.array(per_text(np.log10(both)[block.pair])),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def score_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``documents`` has ``doc_id``, ``text`` and ``held_out``; the model learns from rows that
    aren't held out. Scores are log10 probabilities of the whole text with its end token:
    ``base_score`` of the unigram model, ``score`` of the bigram model. Null counts as the empty
    text, which is one end token, and a null ``held_out`` as false.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    blocks = saved(texts.mapInArrow(_blocks, "block long, doc_ids array<long>, held binary, lengths binary, tokens binary, words binary, counts binary"), "token_blocks")
    n_keys = blocks.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    shards = int(n_keys // SHARD_KEYS) + 1
    asked = blocks.select("block", "words", "counts").mapInArrow(_ask_words(shards), "shard int, block long, words binary, counts binary")
    told = saved(asked.groupBy("shard").applyInPandas(_answer_words, "block long, shard int, places binary, totals binary, names long, seen long, tokens long"), "word_counts")
    sizes = {r["shard"]: r for r in told.groupBy("shard").agg(*(F.max(c).alias(c) for c in ("names", "seen", "tokens"))).collect()}
    names = [sizes[s]["names"] if s in sizes else 0 for s in range(shards)]
    bases = [sum(names[:s]) for s in range(shards)]

    words = told.groupBy("block").agg(F.collect_list(F.struct("shard", "places", "totals")).alias("words"))
    known = blocks.select("block", "doc_ids", "held", "lengths", "tokens").join(words, "block")
    # A block has several times more distinct bigrams than words.
    parts = 4 * shards
    kind = "shard int, block long, contexts binary, sizes binary, totals binary, words binary, counts binary"
    answers = known.mapInArrow(_ask_bigrams(bases, parts), kind).groupBy("shard").applyInPandas(_answer_bigrams(sum(names)), "block long, shard int, shares binary")
    bigrams = saved(answers, "bigram_tries").where("block >= 0").groupBy("block").agg(F.collect_list(F.struct("shard", "shares")).alias("bigrams"))
    n_tokens, n_seen = (sum(r[c] for r in sizes.values()) for c in ("tokens", "seen"))
    kind = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return known.join(bigrams, "block").mapInArrow(_score(bases, parts, n_tokens, n_seen), kind)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(table(spark, data_dir, "documents").withColumn("held_out", held_out))
