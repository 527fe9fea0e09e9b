"""Sampled segmentations into SentencePiece pieces that repeat for the same row key, and their exact decoding.

Forward filtering sums the probabilities of all segmentations of each prefix, once for all
units that share it. Backward sampling then walks from the end of every unit to its start and
draws the last piece in proportion to those sums, for all units of a batch at the same time.
The draws come from a hash of seed, row key and position, so neither partitions nor retries
change a segmentation.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.pieces import Vocabulary, load_vocabulary, units
from turnstile.llm.tables import table
from turnstile.llm.words import mix

#: Edges after which a task starts a new lattice, so that its memory stays bounded.
LATTICE_EDGES = 1_000_000
_BATCH_UNITS = 300_000


class Lattice(dict):
    """End nodes by unit. A node's edges are its possible last pieces, each with the node before it."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float) -> None:
        self.vocabulary = vocabulary
        self.weights = {p: np.exp(sharpness * s) for p, s in vocabulary.scores.items()}
        self.byte_weight = np.exp(sharpness * vocabulary.byte_score)
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.children: dict[int, int] = {}
        self.first, self.ratio = array("q", [0]), [1.0]
        # Per edge: sum of chances up to it, node before, piece; a piece below 0 is a character in bytes.
        self.upto, self.before, self.piece = array("d"), array("q"), array("q")

    def __missing__(self, unit: str) -> int:
        weights, ids, longest, tails, ratio = self.weights, self.vocabulary.ids, self.vocabulary.longest, self.vocabulary.tails, self.ratio
        path = [0]
        for end, character in enumerate(unit, 1):
            step = path[-1] << 21 | ord(character)
            node = self.children.get(step)
            if node is None:
                # Sums of prefixes are kept relative to the prefix before, so long units don't underflow.
                edges, scale = [], 1.0
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = unit[start:end]
                    if piece in weights:
                        edges.append((weights[piece] * scale, path[start], ids[piece]))
                    elif piece not in tails:
                        break
                    scale /= ratio[path[start]]
                if character not in weights:
                    edges.append((self.byte_weight ** len(character.encode()), path[-1], -ord(character) - 1))
                total = sum(e[0] for e in edges)
                node = self.children[step] = len(self.first)
                self.ratio.append(total)
                self.first.append(len(self.upto))
                edges.sort(reverse=True)
                chance = 0.0
                for weight, before, piece in edges:
                    chance += weight / total
                    self.upto.append(chance)
                    self.before.append(before)
                    self.piece.append(piece)
                self.upto[-1] = 2.0
            path.append(node)
        self[unit] = path[-1]
        return path[-1]

    def sample(self, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all units in order, and how many each has."""
        first, upto, before, piece = (np.frombuffer(x, x.typecode) if len(x) else np.zeros(0) for x in (self.first, self.upto, self.before, self.piece))
        state, left = ends.copy(), np.flatnonzero(ends)
        drawn, n = [], np.zeros(len(ends), np.int64)
        while len(left):
            chance = (mix(keys[left] + n[left].astype(np.uint64)) >> np.uint64(11)) * 2.0**-53
            edge = first[state[left]]
            over = np.flatnonzero(chance >= upto[edge])
            while len(over):
                edge[over] += 1
                over = over[chance[over] >= upto[edge[over]]]
            drawn.append((left, piece[edge]))
            state[left] = before[edge]
            n[left] += 1
            left = left[state[left] > 0]
        last = np.cumsum(n) - 1
        out = np.empty(n.sum(), np.int64)
        for step, (row, pieces) in enumerate(drawn):
            out[last[row] - step] = pieces
        return out, n

    def segment(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin."""
        parts = [units(t) for t in texts]
        ends = np.fromiter((self[u] for p in parts for u in p), np.int64, sum(map(len, parts)))
        sizes = np.array([len(p) for p in parts], np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(len(ends)) - np.repeat(bounds[:-1], sizes)
        ids, n = self.sample(ends, mix(np.repeat(keys, sizes) + place.astype(np.uint64)))
        starts = np.concatenate([[0], np.cumsum(n)])[bounds]
        spelled = np.flatnonzero(ids < 0)
        if len(spelled):
            raw = [chr(-c - 1).encode() for c in ids[spelled].tolist()]
            long = np.ones(len(ids), np.int64)
            long[spelled] = [len(r) for r in raw]
            at = np.cumsum(long) - long
            out = np.repeat(ids, long)
            out[np.repeat(at[spelled], long[spelled]) + np.concatenate([np.arange(len(r)) for r in raw])] = np.frombuffer(b"".join(raw), np.uint8) + np.int64(self.vocabulary.first_byte)
            starts = np.append(at, len(out))[starts]
            ids = out
        if len(self.upto) > LATTICE_EDGES:
            self.clear()
        return ids.astype(np.int32), starts


def _encoder(vocabulary: Vocabulary, seed: int, sharpness: float) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Piece ids of texts by their row keys, with one lattice for all batches of a task."""
    lattices: list[Lattice] = []

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        if not lattices:
            lattices.append(Lattice(vocabulary, sharpness))
        rows = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        rows = mix(rows ^ mix(np.array([seed + 1], np.uint64)))
        flat, sizes, at = [], [], 0
        plain = texts.to_pylist()
        while at < len(plain):
            to, length = at, 0
            while to < len(plain) and (to == at or length + len(plain[to] or "") <= 6 * _BATCH_UNITS):
                length += len(plain[to] or "")
                to += 1
            ids, starts = lattices[0].segment([t or "" for t in plain[at:to]], rows[at:to])
            flat.append(ids)
            sizes.append(np.diff(starts))
            at = to
        bounds = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
        mask = texts.is_null() if texts.null_count else None
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *flat])), mask=mask)

    return encode


def _decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    known = vocabulary.table()

    def text(ids: pa.Array) -> pa.Array:
        return pa.array([None if not x.is_valid else b"".join(map(known.__getitem__, x.values.to_numpy().tolist())).decode() for x in ids], pa.string())

    return text


def encode_sampled(vocabulary: Vocabulary, seed: int = 0, sharpness: float = 1.0) -> Callable[[str, str], Column]:
    """A column function of text and row key that gives the piece ids of a sampled segmentation.

    ``sharpness`` over 1 prefers likely segmentations, below 1 it evens them out. Null texts give
    null, empty ones an empty list; a null key draws like the key 0.
    """
    encode = _encoder(vocabulary, seed, sharpness)

    @F.arrow_udf("array<int>")
    def pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return encode(texts, keys)

    return pieces


def decode(vocabulary: Vocabulary) -> Callable[[str], Column]:
    """A column function that gives the exact text of piece ids."""
    text = _decoder(vocabulary)

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return text(ids)

    return texts


def encode_checked(vocabulary: Vocabulary, seed: int = 0) -> Callable[[str, str], Column]:
    """Like :func:`encode_sampled`, as a struct of ``pieces`` and ``lossless``: whether decoding them gives the text back."""
    encode, text = _encoder(vocabulary, seed, 1.0), _decoder(vocabulary)

    @F.arrow_udf("struct<pieces: array<int>, lossless: boolean>")
    def checked(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = encode(texts, keys)
        same = [a == b for a, b in zip(text(ids).to_pylist(), texts.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["pieces", "lossless"])

    # It always gives the same, but Spark would run it anew for each field that is used.
    return checked.asNondeterministic()


def sampled_segmentations(documents: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """All rows and columns with the new column ``pieces``, seeded by ``doc_id``."""
    return documents.withColumn("pieces", encode_sampled(vocabulary, seed)("text", F.xxhash64("doc_id")))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of every document, and whether decoding them gives the text back."""
    encoded = table(spark, data_dir, "documents").select("doc_id", encode_checked(load_vocabulary())("text", F.xxhash64("doc_id")).alias("found"))
    return encoded.select("doc_id", F.size("found.pieces").alias("n_pieces"), "found.pieces", "found.lossless")
