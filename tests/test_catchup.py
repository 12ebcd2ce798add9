"""Members that the daily stream skips, shapes of messages, correction files and refused documents, on made-up rows."""

from datetime import datetime

from record_bridge.operators.scored_log import message_shapes, skipped_members
from record_bridge.plans.corrections import read_corrections, rejected_lines, write_corrections
from record_bridge.sources.csv import conform_insurers


def test_members_below_an_earlier_days_highest_score_are_skipped(spark):
    rows = [("first", 5.0, 1, 9), ("negative", -1.0, 1, 9), ("same day, lower", 3.0, 1, 23), ("tie, next day", 5.0, 2, 0),
            ("higher", 8.0, 2, 1), ("late", 6.0, 4, 0), ("late but above all before", 9.0, 4, 0), ("lower than that, same day", 8.5, 4, 1)]
    log = spark.createDataFrame([("k", m, s, datetime(2026, 5, day, hour)) for m, s, day, hour in rows], "key string, member string, score double, addedAt timestamp")
    assert {r.member for r in skipped_members(log).collect()} == {"negative", "tie, next day", "late"}
    assert skipped_members(log.where("false")).count() == 0


def test_shapes_count_objects_by_field_and_type(spark):
    messages = ['{"a": 1, "A": 1.0, "b\\u0041": null}', '[{"a": "1"}, 5, [{"a": 1}], {"a": 3000000000}]', "{oops", '{"a": 1} {"a": 1}', '"a"', "", "[]", '{"a": [1]}']
    log = spark.createDataFrame([("k", m) for m in messages], "key string, member string")
    got = {(r.field, r.type): r.records for r in message_shapes(log).collect()}
    assert got == {("a", "int"): 1, ("A", "number"): 1, ("bA", "null"): 1, ("a", "string"): 1, ("a", "number"): 1, ("a", "array"): 1}


def test_correction_files_keep_raw_text(spark, tmp_path):
    lines = [("b.csv", 3, ' "x", \r\n é', None), ("b.csv", 2, "", "7"), ("b.csv", 2, "", "7"), ("a b.csv", 9, None, ""), ("a b.csv", 10, "1", " 07")]
    records = spark.createDataFrame(lines, "sourceFile string, lineNo long, branchCode string, insuranceId string")
    insurers = conform_insurers(spark.createDataFrame([("7", "A"), ("7", "B")], "id string, companyName string"))
    branches = spark.createDataFrame([("1", "b", "t", "c")], "code string, legalName string, town string, country string")
    write_corrections(rejected_lines(records, insurers, branches), f"{tmp_path}/out")
    files = sorted((tmp_path / "out").glob("*/*.csv"))
    assert len(files) == 2 and all(f.read_text().startswith("sourceFile,lineNo,branchCode,insuranceId,errors\n") for f in files)
    got = [(r.sourceFile, r.lineNo, r.branchCode, r.insuranceId, r.errors.count(";")) for r in read_corrections(spark, f"{tmp_path}/out").orderBy("sourceFile", "lineNo").collect()]
    assert got == [("a b.csv", 9, None, "", 1), ("b.csv", 2, "", "7", 0), ("b.csv", 3, ' "x", \r\n é', None, 1)]
