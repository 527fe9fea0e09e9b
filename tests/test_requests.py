"""Language-model calls happen once per prompt; report requests get the published model's probability."""

from __future__ import annotations

import uuid
from dataclasses import replace
from pathlib import Path
from turnstile.plans import modeling
from turnstile.settings import ForestParams
from turnstile.sources.star import load_star


def counting_client(folder: str, fails: bool = False):
    """A stand-in for a language model that leaves one file per call in ``folder``."""

    class Client:
        def complete(self, system, prompt, max_tokens, temperature):
            Path(folder, uuid.uuid4().hex).touch()
            if fails:
                raise RuntimeError("service unavailable")
            return prompt.upper()

    return Client


def test_saved_model_serves_later_jobs_and_a_refit_gives_the_same_trees(spark, small_dir, scratch):
    star = load_star(spark, small_dir)
    params = ForestParams(num_trees=5)
    first = modeling.published_on_split(spark, star, scratch, params)[3]
    loaded = modeling.published_on_split(spark, star, scratch, params)[3]
    assert loaded.forest.toDebugString.split("\n", 1)[1] == first.forest.toDebugString.split("\n", 1)[1]
    rows = spark.read.parquet(f"{scratch}/training_rows").where("split = 'train'")
    refit = modeling.ML.train_exit_model(rows.repartition(3, "StoreFormat"), params)
    assert refit.forest.toDebugString.split("\n", 1)[1] == first.forest.toDebugString.split("\n", 1)[1]


def test_saved_model_scores_the_rows_of_the_current_tables(spark, small_dir, scratch):
    star, params = load_star(spark, small_dir), ForestParams(num_trees=2)
    fewer = replace(star, fact=star.fact.where("EmployeeID % 2 = 0"))
    before = modeling.published_on_split(spark, fewer, scratch, params)[0].count()
    now = modeling.published_on_split(spark, star, scratch, params)[0].count()
    assert before < now == modeling.X.training_table(star).count()
    assert modeling.model_roundtrip(spark, star, scratch, params).count() == now
