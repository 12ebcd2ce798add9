"""Correction files: rejected extract lines go back to their owners as CSV, with every reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.model import BRANCH_ERROR, INSURANCE_ERROR
from record_bridge.operators.counting import with_match_counts
from record_bridge.plans.sql import BRANCH_ERROR_SQL, INSURANCE_ERROR_SQL, int32
from record_bridge.plans.translation import branches, insurers
from record_bridge.session import new_run_dir
from record_bridge.sources.csv import CSV_OPTIONS, conform_legacy_records
from record_bridge.sources.tables import read_table

COLUMNS = "sourceFile string, lineNo long, branchCode string, insuranceId string, errors string"
#: Stands for null while reading. Null is written without quotes and empty text with them, which the reader tells apart only so.
_NO_VALUE = "\x01no value\x01"


def rejected_lines(records: DataFrame, insurer_rows: DataFrame, branch_rows: DataFrame) -> DataFrame:
    """Each distinct line that misses a lookup, as it was delivered, with its errors joined by ``; ``.

    Lines are matched by how often their keys occur in the lookups, so a repeated key fans nothing out.
    """
    raw = records.select("sourceFile", "lineNo", *[F.col(c).alias(f"raw_{c}") for c in ("branchCode", "insuranceId")], "branchCode", "insuranceId")
    lines = raw.dropDuplicates(["sourceFile", "lineNo"])
    counted = with_match_counts(conform_legacy_records(lines, ("sourceFile", "lineNo", "raw_branchCode", "raw_insuranceId")), insurer_rows, branch_rows)
    errors = F.concat_ws("; ", F.when(F.col("k_ins") == 0, INSURANCE_ERROR), F.when(F.col("k_br") == 0, BRANCH_ERROR))
    return counted.where("k_ins = 0 or k_br = 0").select(
        "sourceFile", "lineNo", F.col("raw_branchCode").alias("branchCode"), F.col("raw_insuranceId").alias("insuranceId"), errors.alias("errors"))


def write_corrections(rejected: DataFrame, path: str) -> None:
    """One CSV file with a header for each extract file, in a folder named after it, lines in order."""
    (rejected.withColumn("extract", F.col("sourceFile")).repartition("extract").sortWithinPartitions("extract", "lineNo")
     .write.partitionBy("extract").options(**CSV_OPTIONS).csv(path))


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """All correction files under ``path``, null and empty text told apart."""
    options = {**CSV_OPTIONS, "multiLine": "true", "recursiveFileLookup": "true", "nullValue": _NO_VALUE}
    return spark.read.schema(COLUMNS).options(**options).csv(path)


def correction_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines of all extracts, written as correction files and read back."""
    path = new_run_dir(spark, "corrections")
    write_corrections(rejected_lines(read_table(spark, folder, "legacy_records"), insurers(spark, folder), branches(spark, folder)), path)
    return read_corrections(spark, path)


CORRECTION_FILES_SQL = f"""
SELECT DISTINCT sourceFile, lineNo, r.branchCode, r.insuranceId, array_to_string(list_filter([
         CASE WHEN i.id IS NULL THEN {INSURANCE_ERROR_SQL} END, CASE WHEN b.code IS NULL THEN {BRANCH_ERROR_SQL} END], lambda e: e IS NOT NULL), '; ') AS errors
FROM legacy_records r LEFT JOIN (SELECT DISTINCT {int32('id')} AS id FROM insurers) i ON {int32('r.insuranceId')} = i.id
LEFT JOIN (SELECT DISTINCT code FROM branches) b ON r.branchCode = b.code WHERE i.id IS NULL OR b.code IS NULL"""
