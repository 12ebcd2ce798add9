"""Physical plans: filters reach the scan, scans read only what they need, small lookups broadcast."""

from helpers import sf_dir
from record_bridge.plans import log, translation


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_score_range_filters_reach_the_parquet_scan(spark):
    plan = plan_text(log.score_range(spark, sf_dir("sf0.001")))
    assert "StringStartsWith(key,legacy:docs:0)" in plan
    assert "GreaterThanOrEqual(score" in plan and "LessThanOrEqual(score" in plan
    assert "addedAt" not in plan


def test_backlog_reads_two_columns_and_aggregates_partially(spark):
    plan = plan_text(log.backlog_per_key(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<key:string,score:double>" in plan
    assert "partial_count" in plan


def test_small_lookups_are_broadcast_and_the_extract_scan_is_pruned(spark):
    df = translation.outcome_counts(spark, sf_dir("sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan
    assert "ReadSchema: struct<branchCode:string,insuranceId:string>" in plan
