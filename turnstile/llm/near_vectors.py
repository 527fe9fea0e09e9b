"""Near-duplicate embeddings through an index of pivot permutations.

A vector is described by the reference points (pivots) nearest to it, in order. Vectors are posted
in the list of each of their pivots, and two vectors of one list are compared if they have at
least ``shared`` pivots in common. A pair that meets in several lists counts in the first only.
Equal vectors are one class from the start, and long lists are compared block by block.

The index finds almost all pairs, not provably all; what it finds is
verified by cosines in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.tables import join_classes, saved, table

#: Most pivots; their number grows with the square root of the number of vectors up to here.
PIVOTS = 16_384
#: Pivots that describe a vector.
NEAREST = 6
#: Vectors of a list that are compared at once with as many others.
BLOCK = 2048
#: Pivots that are closer than this say the same; only the first is kept.
DISTINCT = 0.9


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length 1, short ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size)[None] < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """The vectors of a sample that are not close to an earlier pivot."""
    close = np.abs(sample @ sample.T) >= DISTINCT
    kept: list[int] = []
    free = np.ones(len(sample), bool)
    for i in range(len(sample)):
        if free[i]:
            kept.append(i)
            free &= ~close[i]
    return sample[kept]


def _describe(pivots: np.ndarray, size: int) -> Callable:
    """Add the numbers of each vector's nearest pivots."""
    nearest = min(NEAREST, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                near = np.argsort(-(_unit(batch.column("vector"), size) @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, nearest, dtype=np.int32), pa.array(near.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "pivots"])

    return run


def _shared_pivots(near: np.ndarray, pivot: int) -> np.ndarray:
    """For each two vectors the number of common pivots, and 256 more for each that comes before ``pivot``."""
    names, place = np.unique(near, return_inverse=True)
    place = place.reshape(near.shape)
    shared = np.zeros((len(near), len(near)), np.float32)
    for at in range(0, len(names), 1024):
        marks = np.zeros((len(near), min(1024, len(names) - at)), np.float32)
        row, k = np.nonzero((place >= at) & (place < at + 1024))
        marks[row, place[row, k] - at] = np.where(near[row, k] < pivot, 16, 1)
        shared += marks @ marks.T
    return shared


def _heads(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's connected group."""
    head = np.full(len(linked), -1)
    for i in range(len(linked)):
        front = np.array([i]) if head[i] < 0 else np.zeros(0, int)
        while len(front):
            head[front] = i
            front = np.flatnonzero(linked[front].any(axis=0) & (head < 0))
    return head


def _links(cosine: float, shared: int, size: int) -> Callable:
    """Direct links of each vector in one list, or between two blocks of it, and the head of its linked group."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        side = rows["side"].to_numpy()
        near = rows["pivots"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        counts = _shared_pivots(near, rows["pivot"][0].as_py())
        candidates = (counts >= min(shared, near.shape[1])) & (counts < 256)
        np.fill_diagonal(candidates, False)
        if side.min() != side.max():
            candidates &= side[:, None] != side[None]
        unit = _unit(rows["vector"].combine_chunks(), size)
        linked = candidates & (unit @ unit.T >= cosine)
        head = _heads(linked)
        some = np.flatnonzero(linked.any(axis=1))
        named = pa.table({"class": rows["class"], "first_id": rows["first_id"]})
        return pa.table(
            [*named.take(some).columns, *named.take(head[some]).columns, pa.array((linked @ rows["copies"].to_numpy())[some])],
            ["class", "first_id", "head", "head_id", "links"],
        )

    return run


def near_vectors(vectors: DataFrame, same: Column | None = None, cosine: float = 0.98, shared: int = 2) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id`` and ``embedding``.

    Only vectors with an equal, non-null value of ``same`` are compared. ``n_links`` counts the
    other vectors whose cosine is at least ``cosine``, ``component_id`` is the smallest ``vec_id``
    that links reach, and ``kept`` marks the row of that id. Vectors that are null, empty or zero, or
    hold a null or non-finite component, link with nothing; a shorter vector counts as filled up
    with zeros. Rows that repeat a ``vec_id`` are rows of their own.
    """
    spark = vectors.sparkSession
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), (F.lit(0) if same is None else same).cast("string").alias("label"))
    digest = F.concat(F.hex(F.xxhash64("label", "vector")), F.lit("-"), F.hex(F.xxhash64("vector", "label")))
    rows = saved(rows.withColumn("class", F.when(F.coalesce(whole, F.lit(False)) & F.col("label").isNotNull(), digest)), "vectors")
    classes = rows.where("class is not null").groupBy("class").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    classes = saved(classes, "classes")
    n, size = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = classes.select("vector").orderBy(F.xxhash64("class")).limit(min(PIVOTS, 2 * isqrt(n) + 1)).toArrow()["vector"].combine_chunks()
    pivots = choose_pivots(_unit(sample, size or 1))

    described = saved(classes.mapInArrow(_describe(pivots, size or 1), f"{_ddl(classes)}, pivots array<int>"), "described")
    # Two vectors with so many common pivots share one before the last ``shared - 1`` of each, by number.
    first = F.slice(F.array_sort("pivots"), 1, F.greatest(F.size("pivots") - shared + 1, F.lit(1)))
    posted = described.withColumn("pivot", F.explode(first))
    lists = posted.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sides = posted.join(lists, ["label", "pivot"]).withColumn("side", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    sides = sides.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = sides.groupBy("label", "pivot", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")).applyInArrow(
        _links(cosine, shared, size or 1), "class string, first_id long, head string, head_id long, links long"
    )
    links = saved(links, "links")

    ends = links.select(F.struct("first_id", "class").alias("a"), F.struct(F.col("head_id").alias("first_id"), F.col("head").alias("class")).alias("b"))
    joined = connected_components(ends, "a", "b").select("node.class", F.col("component.first_id").alias("component_id"))
    found = classes.select("class", "first_id", "copies").join(links.groupBy("class").agg(F.sum("links").alias("others")), "class", "left").join(joined, "class", "left")
    found = found.select("class", "copies", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    placed = join_classes(rows.where("class is not null").select("vec_id", "class"), saved(found, "found"), "class", "copies").select("vec_id", "n_links", "component_id")
    alone = rows.where("class is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` with equal labels, linked from a cosine of 0.98."""
    return near_vectors(table(spark, data_dir, "embeddings"), same=F.col("label"))
