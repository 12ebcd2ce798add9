"""Choosing a lookup's join: the broadcast size probe and hot-key detection for salting."""

from pyspark.sql import functions as F

from record_bridge.operators.joins import BroadcastLimit, SaltPolicy, bounded_size, hot_keys, hot_keys_of


def keys(spark, n=30000):
    # made-up keys: a third of the rows share one key, a third are null, the rest spread over 500 keys
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 3 == 1, F.lit(None))
        .otherwise((F.col("id") % 500).cast("string"))
        .alias("k")
    )


def test_a_key_holding_a_third_of_the_rows_is_hot_and_null_is_never_listed(spark):
    assert hot_keys(keys(spark), F.col("k"), SaltPolicy(sample_fraction=0.2)) == ["hot"]


def test_the_share_counts_null_keys_in_the_total(spark):
    # 30000 rows, full sample: each spread key holds 20 rows; 20 / 30000 is below 0.001 but at least 0.0005
    assert hot_keys(keys(spark), F.col("k"), SaltPolicy(sample_fraction=1.0, min_share=0.001)) == ["hot"]
    many = hot_keys(keys(spark), F.col("k"), SaltPolicy(sample_fraction=1.0, min_share=0.0005))
    assert len(many) == 501 and "hot" in many and None not in many


def test_empty_input_has_no_hot_keys(spark):
    assert hot_keys(keys(spark).where(F.lit(False)), F.col("k")) == []


def test_size_probe_accepts_a_small_side_and_rejects_by_rows_or_bytes(spark):
    side = spark.createDataFrame([("a", "x" * 10), ("b", None), ("c", "")], "k string, v string")
    rows, size = bounded_size(side)
    # JSON renderings: {"k":"a","v":"xxxxxxxxxx"} 26, {"k":"b"} 9, {"k":"c","v":""} 16; plus 16 per row
    assert (rows, size) == (3, 26 + 9 + 16 + 3 * 16)
    assert bounded_size(side, BroadcastLimit(max_rows=2)) is None
    assert bounded_size(side, BroadcastLimit(max_bytes=size - 1)) is None
    assert bounded_size(side, BroadcastLimit(max_rows=3, max_bytes=size)) == (3, size)
    assert bounded_size(side.where("false")) == (0, 0)


def test_one_pass_over_several_key_columns_finds_each_columns_hot_keys(spark):
    # made-up columns: a string key with a hot value and nulls, an integer key with a hot value, a flat key
    df = keys(spark).withColumn("b", F.when(F.col("k") == "hot", F.lit(7)).otherwise(F.length("k"))).withColumn(
        "c", F.lit(1)
    )
    for policy in (SaltPolicy(sample_fraction=0.3), SaltPolicy(sample_fraction=1.0, min_share=0.0005)):
        together = hot_keys_of(df, [F.col("k"), F.col("b"), F.col("c")], policy)
        alone = [hot_keys(df, F.col(c), policy) for c in ("k", "b", "c")]
        assert [sorted(map(str, x)) for x in together] == [sorted(map(str, x)) for x in alone]
    assert hot_keys_of(df, [F.col("k")], SaltPolicy(sample_fraction=0.3)) == [["hot"]]


def test_size_probe_rejects_by_rows_without_reading_the_other_columns(spark):
    # made-up side whose value column fails when read: only the byte count would read it
    side = spark.range(10).select(F.col("id").alias("k"), F.raise_error(F.lit("value column read")).alias("v"))
    assert bounded_size(side, BroadcastLimit(max_rows=5)) is None
