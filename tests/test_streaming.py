"""Incremental merge and streaming settle: stops, restarts and replays give the batch result."""

from __future__ import annotations

from oracle import assert_matches_sql, normalized
from pyspark.sql import functions as F

from turnstile.operators.measures_sql import FACT_SELECT
from turnstile.operators.reports import monthly_attrition
from turnstile.operators.reports_sql import MONTHLY_ATTRITION_SQL, SETTLED_FACT
from turnstile.sources.star import load_star, read_table
from turnstile.streaming.monthly import stream_monthly_attrition
from turnstile.streaming.settle import SettledStore, delivery_batches, incremental_merge, settle_stream

SETTLED_SQL = f"SELECT {FACT_SELECT} FROM {SETTLED_FACT} f"


def test_incremental_merge_resumes_after_stop(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    batches = delivery_batches(fact, "quarter")
    store = SettledStore(spark, f"{scratch}/store")
    incremental_merge(store, fact, batches, stop_after=3)
    assert store.merged_batches() == {0, 1, 2}
    result = incremental_merge(store, fact, batches)
    assert store.merged_batches() == {b[0] for b in batches}
    assert_matches_sql(result, SETTLED_SQL, small_dir)


def test_incremental_merge_resumes_with_another_split(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    store = SettledStore(spark, f"{scratch}/store")
    incremental_merge(store, fact, delivery_batches(fact, "quarter"), stop_after=4)
    result = incremental_merge(store, fact, delivery_batches(fact, "year"))
    assert_matches_sql(result, SETTLED_SQL, small_dir)


def test_incremental_merge_takes_deliveries_that_arrive_later_in_the_newest_batch(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    store = SettledStore(spark, f"{scratch}/store")
    early = fact.where("LoadedAt < '2025-08-15'")
    incremental_merge(store, early, delivery_batches(early, "year"))
    result = incremental_merge(store, fact, delivery_batches(fact, "year"))
    assert_matches_sql(result, SETTLED_SQL, small_dir)


def test_merging_a_batch_again_changes_nothing(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    batches = delivery_batches(fact, "year")
    store = SettledStore(spark, f"{scratch}/store")
    incremental_merge(store, fact, batches)
    before = normalized(tuple(r) for r in store.settled().collect())
    batch_id, start, end = batches[0]
    cond = (F.col("LoadedAt") >= F.lit(start)) & (F.col("LoadedAt") < F.lit(end)) if end else F.col("LoadedAt") >= F.lit(start)
    store.merge(fact.where(cond), batch_id)
    after = normalized(tuple(r) for r in store.settled().collect())
    assert before == after


def test_batch_split_does_not_matter(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    results = []
    for i, unit in enumerate(("year", "month")):
        store = SettledStore(spark, f"{scratch}/store{i}")
        results.append(normalized(tuple(r) for r in incremental_merge(store, fact, delivery_batches(fact, unit)).collect()))
    assert results[0] == results[1]


def _write_deliveries(fact, source, batches):
    for _, start, end in batches:
        cond = F.col("LoadedAt") >= F.lit(start)
        if end is not None:
            cond = cond & (F.col("LoadedAt") < F.lit(end))
        fact.where(cond).write.mode("append").parquet(source)


def test_stream_restart_from_checkpoint(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    batches = delivery_batches(fact, "quarter")
    half = len(batches) // 2
    store = SettledStore(spark, f"{scratch}/store")
    _write_deliveries(fact, f"{scratch}/source", batches[:half])
    settle_stream(spark, f"{scratch}/source", store, f"{scratch}/ckpt", files_per_batch=4)
    first_pass = store.merged_batches()
    _write_deliveries(fact, f"{scratch}/source", batches[half:])
    settle_stream(spark, f"{scratch}/source", store, f"{scratch}/ckpt", files_per_batch=4)
    assert store.merged_batches() > first_pass
    assert_matches_sql(store.settled(), SETTLED_SQL, small_dir)


def test_streaming_monthly_attrition_equals_batch(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    batches = delivery_batches(fact, "quarter")
    _write_deliveries(fact, f"{scratch}/source", batches)
    star = load_star(spark, small_dir)
    streamed = stream_monthly_attrition(spark, star, f"{scratch}/source", f"{scratch}/run", files_per_batch=8)
    assert_matches_sql(streamed, MONTHLY_ATTRITION_SQL, small_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, monthly_attrition(star).collect()))


def test_waiting_files_are_merged_together(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    fact.repartition(6).write.parquet(f"{scratch}/source")
    store = SettledStore(spark, f"{scratch}/store")
    settle_stream(spark, f"{scratch}/source", store, f"{scratch}/ckpt")
    assert store.merged_batches() == {0}
    assert_matches_sql(store.settled(), SETTLED_SQL, small_dir)


def test_a_first_delivery_without_rows_changes_nothing(spark, small_dir, scratch):
    fact = read_table(spark, small_dir, "fact_employment")
    store = SettledStore(spark, f"{scratch}/store")
    assert store.merge(fact.where("EmploymentSK is null"), 0) == []
    store.merge(fact, 1)
    assert_matches_sql(store.settled(), SETTLED_SQL, small_dir)
