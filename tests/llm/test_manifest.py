"""The Merkle manifest against one built node by node. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from turnstile.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest, and for each leaf what stands left and right of its path, level by level."""
    paths: list[list] = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(n[0] for n in run[:k]), "".join(n[0] for n in run[k + 1 :])))
        nodes = [(digest(*(n[0] for n in run)), [k for n in run for k in n[1]]) for run in runs]
    return nodes[0][0], paths


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Languages of 1, 8, 9 and 74 rows, one of them null, with null and repeated values."""
    sizes = {None: 9, "": 1, "de": 8, "en": 73, "é": 2}
    out = [(100 * g + k, f"Text {k}", lang, "web" if k % 2 else None, k) for g, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    return [*out, out[-1], (5_000, None, "en", "", None)]


def test_manifest_matches_one_built_node_by_node(spark, rows):
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, low int").repartition(7)
    out = manifest.document_manifest(table).withColumn("proof", manifest.proof_digest("path")).withColumn("folded", manifest.folded("digest", "path")).collect()
    groups: dict = {}
    for doc_id, text, lang, source, n_chars in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))
        groups.setdefault(lang, []).append((doc_id, leaf))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(groups[name])]) for name in names]
    root, upper = tree([t[0] for t in trees])
    expected = [
        (doc_id, leaf, subroot, root, digest(*(a + b for a, b in path + above)))
        for name, (subroot, paths), above in zip(names, trees, upper, strict=True)
        for (doc_id, leaf), path in zip(sorted(groups[name]), paths, strict=True)
    ]
    assert sorted((r.item, r.digest, r.subroot, r.root, r.proof) for r in out) == sorted(expected)
    assert {r.folded for r in out} == {root}


def test_a_changed_row_does_not_lead_to_the_root(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    presented = manifest.row_digest("doc_id", "source", "lang", "n_chars", changed)
    proofs = manifest.document_manifest(table, F.struct("doc_id", "text", presented.alias("presented")))
    for r in proofs.withColumn("found", manifest.folded("item.presented", "path")).collect():
        assert (r.found == r.root) == (r.item.doc_id % 5 != 0 or r.item.text is None)


def test_manifest_of_one_row_and_of_none(spark, rows):
    table = spark.createDataFrame(rows[:1], "doc_id long, text string, lang string, source string, n_chars long")
    (one,) = manifest.document_manifest(table).collect()
    assert one.digest == one.subroot == one.root
    assert one.path == []
    assert manifest.document_manifest(table.where("false")).count() == 0
