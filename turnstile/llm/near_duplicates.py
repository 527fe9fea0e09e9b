"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every document's set of word shingles gets a signature of 64 coordinates. Documents are posted
under their coordinate-value pairs, and two documents whose sets are similar enough collide on
at least ``match`` of them. Three things keep the join small without losing a pair:

* documents with equal sets are one class from the start;
* prefix: two signatures with ``match`` common pairs share at least one among the
  ``64 - match + 1`` pairs of each that the fewest classes have, so only those are posted.
  A passage found in a third of all texts has frequent pairs and drops out of the prefixes;
* skip: documents of one posting are chained to its smallest member, not paired with each other.
  The families that arise are compared inside, where collisions are counted over whole
  signatures, pairs that are already connected are skipped, and the rest are confirmed on
  the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.components import connected_components
from turnstile.llm.tables import binary_column, bit_filter, packed_lists, passes, saved, slices, table
from turnstile.llm.words import hash_shingles, hash_words, mix

COORDINATES = 64
#: Shingles of a family that one block holds, each text counting 200 more; larger families are compared block by block.
BLOCK_SHINGLES = 1_000_000
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(101, COORDINATES + 101, dtype=np.uint64))


def match_threshold(similarity: float) -> int:
    """Fewest common coordinates that a similar pair has, but for a chance below one in a hundred million."""
    from math import comb

    chance, k = 0.0, 0
    while True:
        chance += comb(COORDINATES, k) * similarity**k * (1 - similarity) ** (COORDINATES - k)
        if chance > 1e-8:
            return max(k, 1)
        k += 1


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text in one array, and where each text's begin."""
    flat, bounds = hash_shingles(*hash_words(texts), size)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        flat[low:high].sort()
    first = np.ones(len(flat), bool)
    first[1:] = flat[1:] != flat[:-1]
    first[bounds[:-1][bounds[:-1] < len(flat)]] = True
    return flat[first], np.concatenate([[0], np.cumsum(first)])[bounds]


def _per_set(op: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each non-empty set; 0 for empty ones."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = op.reduceat(values, bounds[full])
    return out


def signatures(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.empty((len(bounds) - 1, COORDINATES), np.uint64)
    for k in range(COORDINATES):
        out[:, k] = _per_set(np.minimum, flat * _FACTORS[k], bounds)
    return out


def _class_keys(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits that stand for the whole set."""
    return np.stack([mix(_per_set(np.add, flat, bounds)), _per_set(np.add, mix(flat), bounds)], axis=1)


def _sketch(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, bounds = shingle_sets(batch.column("text"), size)
            n = np.diff(bounds)
            keys = binary_column(_class_keys(flat, bounds))
            signed = binary_column(signatures(flat, bounds))
            empty = pa.array(n == 0)
            none = pa.scalar(None, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pc.if_else(empty, none, keys), pc.if_else(empty, none, signed)],
                ["doc_id", "n_shingles", "class", "signature"],
            )

    return run


def _tokens(signed: pa.Array) -> np.ndarray:
    """One number for each coordinate-value pair of each signature."""
    flat = np.frombuffer(b"".join(signed.to_pylist()), np.uint64).reshape(-1, COORDINATES)
    return mix(flat ^ _SALTS)


def _post(bits: np.ndarray | None) -> Callable:
    """Post each class under its coordinate-value pairs, or under those that the filter knows as shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 4096):
                batch = whole.slice(at, 4096)
                tokens = _tokens(batch.column("signature"))
                if bits is None:
                    yield pa.RecordBatch.from_arrays([pa.array(tokens.ravel().view(np.int64))], ["pair"])
                    continue
                row, k = np.nonzero(passes(bits, tokens))
                yield pa.RecordBatch.from_arrays([pa.array(tokens[row, k].view(np.int64)), batch.column("class").take(pa.array(row))], ["pair", "class"])

    return run


def _families(classes: DataFrame, match: int) -> DataFrame:
    """Classes that may be similar to another one, with a common family key."""
    shared = saved(classes.select("signature").mapInArrow(_post(None), "pair long").groupBy("pair").agg(F.count("*").alias("holders")).where("holders > 1"), "pairs")
    posted = classes.select("class", "signature").mapInArrow(_post(bit_filter(shared, F.col("pair"))), "pair long, class binary")
    held = posted.join(shared, "pair").groupBy("class").agg(F.array_sort(F.collect_list(F.struct("holders", "pair"))).alias("pairs"))
    # Pairs that no other class has come first in the order, so they use up the prefix.
    room = F.lit(COORDINATES - match + 1) - (F.lit(COORDINATES) - F.size("pairs"))
    prefix = saved(held.where(room > 0).select("class", F.explode(F.slice("pairs", 1, room)).alias("p")).select("class", "p.pair"), "prefixes")
    heads = prefix.groupBy("pair").agg(F.min("class").alias("head"), F.count("*").alias("n")).where("n > 1")
    chained = prefix.join(heads, "pair").select("class", "head").where("class <> head")
    return connected_components(chained, "class", "head").select(F.col("node").alias("class"), F.col("component").alias("family"))


def _low_bits(column: str) -> Column:
    """The first four bytes of a class key as a little-endian number, as a bit filter takes them."""
    return F.conv(F.hex(F.concat(*(F.substring(column, k, 1) for k in (4, 3, 2, 1)))), 16, 10).cast("long")


def _member_sets(size: int, bits: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, bounds = shingle_sets(batch.column("text"), size)
            keys = _class_keys(flat, bounds)
            some = np.flatnonzero(passes(bits, keys[:, 0]) & (np.diff(bounds) > 0))
            if len(some):
                yield pa.RecordBatch.from_arrays([binary_column(keys[some]), packed_lists(flat, bounds).take(pa.array(some))], ["class", "shingles"])

    return run


def _links(percent: int, match: int) -> Callable:
    """Links that connect the similar sets of one block, or of two blocks with each other."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["class", "side"]).sort_values(["side", "class"])
        parts = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        flat, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        n, side = np.diff(bounds), rows["side"].to_numpy()
        signed = signatures(flat, bounds)
        names, local = np.unique(flat, return_inverse=True)
        mark = np.zeros(len(names), bool)
        group = np.arange(len(parts))
        found = []
        two = side[0] != side[-1]
        # Sets that share most with the others come first: they connect a family early.
        popular = np.bincount(local)[local]
        for i in np.argsort(-np.add.reduceat(popular, bounds[:-1]) / n, kind="stable"):
            alike = 100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])
            other = np.flatnonzero(alike & (group != group[i]) & ((side != side[i]) if two else True))
            other = other[np.count_nonzero(signed[other] == signed[i], axis=1) >= match]
            if not len(other):
                continue
            mine = local[bounds[i] : bounds[i + 1]]
            mark[mine] = True
            common = np.array([np.count_nonzero(mark[local[bounds[j] : bounds[j + 1]]]) for j in other])
            mark[mine] = False
            for j in other[100 * common >= percent * (n[other] + n[i] - common)]:
                if group[j] != group[i]:
                    found.append((i, j))
                    group[group == group[j]] = group[i]
        names = rows["class"].to_numpy()
        return pd.DataFrame({"a": [names[i] for i, _ in found], "b": [names[j] for _, j in found]}, columns=["a", "b"])

    return run


def near_duplicates(documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked when the intersection of their shingle sets is at least ``similarity``
    of the union (compared in whole per cent); ``component_id`` is the smallest ``doc_id`` that
    links reach, and ``kept`` marks the document of that id. A text with fewer words than a
    shingle counts as one shingle. Null, empty and blank texts have no shingles and stay alone.
    Rows that repeat a ``doc_id`` are rows of their own. Other columns are ignored.
    """
    percent = round(100 * similarity)
    match = match_threshold(similarity)
    documents = documents.select("doc_id", "text")
    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string("n_shingles long, class binary, signature binary").fields])
    sketches = saved(documents.mapInArrow(_sketch(shingle_words), schema), "sketches")
    classes = saved(
        sketches.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "classes",
    )
    families = saved(_families(classes, match), "families")

    weighed = families.join(classes.select("class", "n_shingles"), "class")
    blocks = weighed.groupBy("family").agg(F.ceil(F.sum(F.col("n_shingles") + 200) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sides = families.join(blocks, "family").withColumn("side", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    sides = sides.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = documents.select("text").mapInArrow(_member_sets(shingle_words, bit_filter(families, _low_bits("class"))), "class binary, shingles binary")
    links = (
        sides.join(sets.dropDuplicates(["class"]), "class")
        .groupBy("family", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .applyInPandas(_links(percent, match), "a binary, b binary")
    )
    joined = connected_components(links, "a", "b").withColumnRenamed("node", "class")
    ids = joined.join(classes.select("class", "first_id"), "class")
    moved = joined.join(ids.groupBy("component").agg(F.min("first_id").alias("moved_id")), "component").select("class", "moved_id")
    settled = classes.join(moved, "class", "left").select("class", F.coalesce("moved_id", "first_id").alias("component_id"))
    return (
        sketches.drop("signature")
        .join(settled, "class", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, linked from a similarity of 0.85."""
    return near_duplicates(table(spark, data_dir, "documents"), similarity=0.85)
