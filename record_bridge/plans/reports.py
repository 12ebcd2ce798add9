"""Queries for data-quality reports over the extract and the lookup tables.

Every function takes ``(spark, folder)`` and reads ``legacy_records``,
``branches`` and ``insurers`` from ``folder``. The ``*_SQL`` constants state
the exact results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from record_bridge.operators import reports as R
from record_bridge.plans.sql import WS, int32
from record_bridge.plans.translation import branches, insurers
from record_bridge.session import new_run_dir
from record_bridge.sources.tables import read_table


def _raw(spark, folder, name):
    return read_table(spark, folder, name)


def unmatched_branch_codes(spark: SparkSession, folder: str) -> DataFrame:
    return R.unmatched_branch_codes(_raw(spark, folder, "legacy_records"), branches(spark, folder))


UNMATCHED_BRANCH_CODES_SQL = """
SELECT branchCode, count(*) AS records FROM legacy_records l
WHERE NOT EXISTS (SELECT 1 FROM branches b WHERE b.code = l.branchCode) GROUP BY 1"""


def unmatched_insurance_ids(spark: SparkSession, folder: str) -> DataFrame:
    return R.unmatched_insurance_ids(_raw(spark, folder, "legacy_records"), insurers(spark, folder))


UNMATCHED_INSURANCE_IDS_SQL = f"""
WITH l AS (SELECT insuranceId, {int32('insuranceId')} AS value FROM legacy_records),
i AS (SELECT {int32('id')} AS id FROM insurers)
SELECT insuranceId, value, count(*) AS records FROM l
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.id = l.value) GROUP BY 1, 2"""


def _nf(expr: str) -> str:
    t = f"translate(trim({expr}, {WS}), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"(CASE WHEN regexp_full_match({t}, '0+') THEN '0' ELSE ltrim({t}, '0') END)"


def branch_code_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return R.branch_code_near_misses(_raw(spark, folder, "legacy_records"), branches(spark, folder))


BRANCH_CODE_NEAR_MISSES_SQL = f"""
WITH m AS (
  SELECT branchCode, count(*) AS records FROM legacy_records l
  WHERE branchCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.code = l.branchCode) GROUP BY 1),
c AS (SELECT DISTINCT code FROM branches WHERE code IS NOT NULL)
SELECT m.branchCode, c.code, m.records FROM m JOIN c ON {_nf('m.branchCode')} = {_nf('c.code')}
WHERE {_nf('c.code')} <> ''"""


def dimension_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.dimension_duplicate_keys(branches(spark, folder), insurers(spark, folder))


DIMENSION_DUPLICATE_KEYS_SQL = f"""
SELECT 'branch' AS dimension, code AS key, count(*) AS rows FROM branches WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'insurance', CAST({int32('id')} AS VARCHAR), count(*) FROM insurers WHERE {int32('id')} IS NOT NULL
GROUP BY {int32('id')} HAVING count(*) > 1"""


def dimension_conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return R.dimension_conflicting_duplicates(branches(spark, folder), insurers(spark, folder))


DIMENSION_CONFLICTING_DUPLICATES_SQL = f"""
SELECT 'branch' AS dimension, code AS key, count(*) AS rows,
       count(DISTINCT {{'legalName': legalName, 'town': town, 'country': country}}) AS variants
FROM branches WHERE code IS NOT NULL GROUP BY code HAVING variants > 1
UNION ALL
SELECT 'insurance', CAST({int32('id')} AS VARCHAR), count(*), count(DISTINCT {{'companyName': companyName}})
FROM insurers WHERE {int32('id')} IS NOT NULL GROUP BY {int32('id')} HAVING count(DISTINCT {{'companyName': companyName}}) > 1"""


def dimension_key_problems(spark: SparkSession, folder: str) -> DataFrame:
    return R.dimension_key_problems(branches(spark, folder), _raw(spark, folder, "insurers"))


DIMENSION_KEY_PROBLEMS_SQL = f"""
WITH p AS (
  SELECT 'branch' AS dimension, code AS rawKey,
         CASE WHEN code IS NULL THEN 'null_key' WHEN code <> trim(code, {WS}) THEN 'white_space' END AS problem
  FROM branches
  UNION ALL
  SELECT 'insurance', id, CASE WHEN id IS NULL THEN 'null_key' WHEN {int32('id')} IS NULL THEN 'not_an_integer' END
  FROM insurers)
SELECT dimension, rawKey, problem, count(*) AS rows FROM p WHERE problem IS NOT NULL GROUP BY 1, 2, 3"""


def insurance_id_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined extract lines, written to their own Parquet table and read back from it."""
    path = new_run_dir(spark, "insurance-id-quarantine")
    quarantined = R.insurance_id_quarantine(_raw(spark, folder, "legacy_records"))
    quarantined.write.parquet(path)
    return spark.read.schema(quarantined.schema).parquet(path)


INSURANCE_ID_QUARANTINE_SQL = f"""
SELECT sourceFile, lineNo, insuranceId, branchCode FROM legacy_records
WHERE insuranceId IS NOT NULL AND {int32('insuranceId')} IS NULL"""


def duplicate_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_input_rows(_raw(spark, folder, "legacy_records"))


DUPLICATE_INPUT_ROWS_SQL = """
SELECT sourceFile, lineNo, count(*) AS copies FROM legacy_records GROUP BY 1, 2 HAVING count(*) > 1"""


def unused_branches(spark: SparkSession, folder: str) -> DataFrame:
    return R.unused_branches(branches(spark, folder), _raw(spark, folder, "legacy_records"))


UNUSED_BRANCHES_SQL = """
SELECT code, count(*) AS rows FROM branches b
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legacy_records l WHERE l.branchCode = b.code) GROUP BY 1"""


def unmatched_code_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return R.unmatched_code_cardinality(_raw(spark, folder, "legacy_records"), branches(spark, folder))


# Exact counts; the query's estimate must lie within 5% of each.
UNMATCHED_CODE_CARDINALITY_EXACT_SQL = """
SELECT sourceFile, count(DISTINCT branchCode)::DOUBLE AS distinct_estimate FROM legacy_records l
WHERE branchCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.code = l.branchCode) GROUP BY 1"""
