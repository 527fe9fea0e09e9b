"""Exact top-k search by inner product over vectors bucketed by length.

Candidates lie in blocks, and within a block in buckets of similar length, the longest first. A
query's k-th best score so far, divided by its own length and by the bucket's, is the cosine a
candidate of the bucket must reach. Over 1 the bucket is skipped; when it is high, one
coordinate already rules most candidates out; when it is low, pruning would not pay. What is
left is verified by whole products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import saved, table

BLOCK, QUERIES, BUCKET = 8192, 1024, 1024
#: Local cosine from which a look at one coordinate pays.
COORDINATE_FROM = 0.6


def _blocks(scale: int, size: int) -> Callable:
    """Pack vectors of equal dimension as rows of (dimension, number, ids, whole-number components)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        made = 0

        def packed(dimension: int, rows: list) -> pa.RecordBatch:
            nonlocal made
            made += 1
            ids, vectors = np.array([r[0] for r in rows], np.int64), np.stack([r[1] for r in rows])
            # As Spark does, what is out of the range of a long is cut to it.
            whole = np.clip(np.floor(vectors * scale), -(2.0**63), 2.0**63 - 1024).astype(np.int64)
            return pa.RecordBatch.from_pydict({"dimension": [dimension], "number": [made - 1], "ids": [ids.tobytes()], "vectors": [whole.tobytes()]})

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if vec_id is None or not vector.is_valid or not len(vector) or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(values).all():
                    rows = waiting.setdefault(len(values), [])
                    rows.append((vec_id, values))
                    if len(rows) == size:
                        yield packed(len(values), waiting.pop(len(values)))
        for dimension, rows in waiting.items():
            yield packed(dimension, rows)

    return run


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point as long as every sum fits, else in 64-bit numbers."""
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[-1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate id and score of the k best candidates of each query; ties go to smaller ids."""
    lengths, own = np.linalg.norm(vectors.astype(float), axis=1), np.linalg.norm(queries.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    pool = [np.zeros(0, np.int64)] * 3
    floor = np.full(len(queries), -np.inf)
    focus = np.abs(queries).argmax(axis=1)
    for at in range(0, len(order), BUCKET):
        members = order[at : at + BUCKET]
        bucket, longest = vectors[members], lengths[members[0]]
        reach = own * longest * (1 + 1e-12)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, floor / reach, np.where(floor > 0, np.inf, -np.inf))
        hits = []
        plain = np.flatnonzero(cosine < COORDINATE_FROM)
        if len(plain):
            scores = _products(queries[plain], bucket)
            scores = np.where(query_ids[plain, None] == ids[members][None], np.iinfo(np.int64).min, scores)
            least = np.partition(scores, -k, axis=1)[:, -k] if len(members) > k else np.full(len(plain), np.iinfo(np.int64).min)
            row, column = np.nonzero((scores >= np.maximum(least, np.where(np.isfinite(floor[plain]), floor[plain], np.iinfo(np.int64).min).astype(np.int64))[:, None]) & (query_ids[plain, None] != ids[members][None]))
            hits.append((plain[row], ids[members[column]], scores[row, column]))
        for q in np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1)):
            one = queries[q, focus[q]] / own[q]
            other = bucket[:, focus[q]] / np.maximum(lengths[members], 1e-300)
            bound = one * other + np.sqrt(np.maximum(0, 1 - one * one)) * np.sqrt(np.maximum(0, 1 - other * other))
            near = np.flatnonzero((bound >= cosine[q] - 1e-9) & (ids[members] != query_ids[q]))
            if len(near):
                scores = _products(queries[q : q + 1], bucket[near])[0]
                keep = scores >= floor[q]
                hits.append((np.full(keep.sum(), q), ids[members[near[keep]]], scores[keep]))
        if hits:
            row, found, score = (np.concatenate([pool[i], *(h[i] for h in hits)]) for i in range(3))
            best = np.lexsort((found, -score, row))
            row = row[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            kept = best[rank < k]
            pool = [np.concatenate([pool[i], *(h[i] for h in hits)])[kept] for i in range(3)]
            full = row[rank == k - 1]
            floor[full] = score[best][rank == k - 1]
    return pool[0], pool[1], pool[2]


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest products of each query with all other rows.

    Components count as ``floor(scale * x)``. ``vectors`` has ``vec_id`` and ``embedding``; rows
    that ``is_query`` marks are the queries. Rows without an id, and vectors that are null, empty
    or hold a null or non-finite component, take no part. Vectors meet only those of their own
    dimension. A row with the query's id is its own and never its neighbour.
    """
    shape = "dimension long, number long, ids binary, vectors binary"
    rows = vectors.select("vec_id", "embedding")
    candidates = saved(rows.mapInArrow(_blocks(scale, BLOCK), shape).withColumn("part", F.monotonically_increasing_id()), "vector_blocks")
    asked = rows.where(is_query).coalesce(4).mapInArrow(_blocks(scale, QUERIES), shape)
    # Each block of queries meets each block of candidates, as two rows.
    parts = candidates.select("dimension", "part")
    asked = asked.select("dimension", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).join(parts, "dimension")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, query_ids, queries, ids, block in zip(*(batch.column(i) for i in range(5)), strict=True):
                shape = (-1, dimension.as_py())
                of = lambda x: np.frombuffer(x.as_buffer(), np.int64)
                row, found, score = best_products(of(query_ids), of(queries).reshape(shape), of(ids), of(block).reshape(shape), k)
                yield pa.RecordBatch.from_arrays([pa.array(of(query_ids)[row]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    pairs = asked.join(candidates, ["dimension", "part"]).select("dimension", "query_ids", "queries", "ids", "vectors")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all others."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
