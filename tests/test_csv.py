"""Reading CSV files: columns follow each file's own header, large files can be cut up."""

import gzip

import pytest
from pyspark.errors import StreamingQueryException

from record_bridge.sources.csv import csv_scan, load_branches_csv, load_legacy_csv, read_csv, stream_csv
from record_bridge.streaming.jobs import run_to_end


def test_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "a.csv").write_text("branchCode,insuranceId\n00100,5\n")
    (tmp_path / "sub" / "b.csv").write_text('insuranceId,note,branchCode\n7,"x, y",0042\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"\xef\xbb\xbfinsuranceId,branchCode\n8,K1\n"))
    (tmp_path / "_SUCCESS").write_text("")
    (tmp_path / "empty.csv").write_text("")
    got = load_legacy_csv(spark, str(tmp_path)).collect()
    assert sorted((r.branchCode, r.insuranceId) for r in got) == [("00100", 5), ("0042", 7), ("K1", 8)]


def test_inference_gives_a_column_one_type_over_files_of_either_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,id,size\n0042,7,1\n")
    (tmp_path / "b.csv").write_text("id,code,size\n8,A1,2.5\n")
    got = csv_scan(spark, str(tmp_path))
    assert got.dtypes == [("code", "string"), ("id", "int"), ("size", "double")]
    assert sorted(tuple(r) for r in got.collect()) == [("0042", 7, 1.0), ("A1", 8, 2.5)]


def test_file_names_with_spaces_and_signs(spark, tmp_path):
    (tmp_path / "a 100%.csv").write_text("branchCode,insuranceId\n00100,5\n")
    (tmp_path / "b#2.csv").write_text("insuranceId,branchCode\n7,K1\n")
    got = load_legacy_csv(spark, str(tmp_path)).collect()
    assert sorted((r.branchCode, r.insuranceId) for r in got) == [("00100", 5), ("K1", 7)]


def test_a_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,legalName,town,country\n1,a,b,c\n")
    assert load_branches_csv(spark, str(tmp_path)).count() == 1
    (tmp_path / "b.csv").write_text("code,legalName,town\n1,a,b\n")
    with pytest.raises(Exception, match="country"):
        load_branches_csv(spark, str(tmp_path))


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("branchCode,insuranceId\n" + "00100,5\n" * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert read_csv(spark, str(tmp_path), multi_line=False).rdd.getNumPartitions() > 2
        assert load_legacy_csv(spark, str(tmp_path), multi_line=False).count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_stream_refuses_another_column_order(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("insuranceId,branchCode\n7,0042\n")
    stream = stream_csv(spark, str(folder), "branchCode string, insuranceId string")
    with pytest.raises(StreamingQueryException):
        run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp"))
                   .trigger(availableNow=True).start(str(tmp_path / "out")))
