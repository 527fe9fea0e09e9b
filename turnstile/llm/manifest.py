"""A Merkle manifest of a table: one digest that fixes every row, and a short proof for each row.

Rows are the leaves. Inside a group they are ranked by key, and every run of eight neighbours
becomes the digest of their digests, until one node is left; the groups' last nodes are joined
the same way into the root. Every node is labelled with the interval of leaf ranks it covers, so
one equality on the level's bucket and the containment of intervals attach a node to its parent,
and the intervals of the parent's children without the node's own are its siblings. Paths are
handed down from the root level by level; no group's rows ever meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import saved
from turnstile.ranking import ranked

FANOUT = 8
_STEP = "array<struct<left:string,right:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows read the same."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a row's digest leads to along the siblings of its path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column | str) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"]))), 256)


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Label the leaves of each ``tree`` with the interval that holds their own rank alone."""
    return ranked(leaves, "tree", *order).withColumn("low", F.col("rank")).withColumnRenamed("rank", "high")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of ``level`` above those of the level below it; trees that have one node left are done."""
    runs = nodes.where(F.col("size") > FANOUT ** (level - 1)).groupBy("tree", "size", F.expr(f"low div {FANOUT**level}").alias("bucket"))
    made = runs.agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
    return made.select(
        "tree",
        "size",
        "bucket",
        F.col("children")[0]["low"].alias("low"),
        F.element_at("children", -1)["high"].alias("high"),
        F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
        "children",
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all levels above them, each written before the next is made."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while FANOUT ** (len(levels) - 1) < largest:
        levels.append(saved(_parents(levels[-1], len(levels)), "nodes"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    return reduce(DataFrame.union, (nodes.where(F.col("size") <= FANOUT**k).select("tree", "digest") for k, nodes in enumerate(levels)))


def _with_paths(levels: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """The leaves with ``subroot``, ``root`` and the ``path`` to it; ``crowns`` holds them for the last node of each tree."""
    above = None
    for k in reversed(range(len(levels))):
        nodes = levels[k]
        placed = nodes.where(F.col("size") <= FANOUT**k).join(crowns, "tree")
        if above is not None:
            parents = above.select("tree", "bucket", F.col("low").alias("from"), F.col("high").alias("to"), "children", "subroot", "root", F.col("path").alias("rest"))
            inner = nodes.where(F.col("size") > FANOUT**k).withColumn("up", F.expr(f"low div {FANOUT ** (k + 1)}"))
            inner = inner.join(parents.withColumnsRenamed({"bucket": "up", "children": "run"}), ["tree", "up"]).where("from <= low and high <= to")
            step = F.struct(
                F.expr("array_join(filter(run, x -> x.high < low).digest, '')").alias("left"),
                F.expr("array_join(filter(run, x -> x.low > high).digest, '')").alias("right"),
            )
            inner = inner.withColumn("path", F.concat(F.array(step), "rest"))
            placed = placed.unionByName(inner.select(*placed.columns))
        above = placed
    return above


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows of ``group``, ``key``, ``digest`` and ``item``.

    ``group`` (a string) and ``key`` order the leaves, groups by their UTF-8 bytes with null first;
    rows of equal key go by digest. ``path`` holds, from the leaf up, the digests left and right
    of it. ``item`` is carried along and may be any column. An empty table gives no rows.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree"), "key", "digest", "item")
    levels = _levels(_ranked(named, "key", "digest"))
    subroots = saved(_tops(levels), "subroots")
    crown = _levels(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    top = _tops(crown).select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_STEP).alias("path"))
    crowns = _with_paths(crown, top).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(levels, saved(crowns, "crowns")).select("item", "digest", "subroot", "root", "path")


def document_manifest(documents: DataFrame, item: Column | None = None) -> DataFrame:
    """``item, digest, subroot, root, path`` for every row of ``documents``, grouped by language.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; nulls are told from
    empty values. ``item`` is what identifies the row in the result, by default its ``doc_id``.
    Rows that repeat a ``doc_id`` are leaves of their own. Other columns are not covered.
    """
    digest = row_digest("doc_id", "source", "lang", "n_chars", "text")
    item = F.col("doc_id") if item is None else item
    return inclusion_proofs(documents.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), digest.alias("digest"), item.alias("item")))
