"""Scratch paths live under the session's shared checkpoint folder and never repeat."""

from __future__ import annotations

from turnstile.session import checkpoint_root, scratch_path


def test_scratch_paths_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == root
