"""Data-quality reports on extracts and lookups.

Reports on keys aggregate first (partial aggregation runs before any shuffle, so
a hot key such as the head-office branch costs one row per task) and join
the small aggregates afterwards; lookups take part only through their
distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from record_bridge.functions.text import code_normal_form, parse_int32, trim_ascii
from record_bridge.operators.counting import envelopes, with_match_counts
from record_bridge.operators.joins import lookup_side


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def unmatched_branch_codes(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch codes of the extract that equal no branch code exactly, with their record counts.

    Null is one group of its own and always misses.
    """
    per_code = records.groupBy("branchCode").agg(_count("records"))
    known = lookup_side(branches.select(F.col("code").alias("__code")).where(F.col("__code").isNotNull()).distinct())
    return per_code.join(known, per_code["branchCode"] == known["__code"], "left_anti")


def unmatched_insurance_ids(records: DataFrame, insurers_conformed: DataFrame) -> DataFrame:
    """Raw insurance id texts whose integer reading is null or equals no insurer id."""
    per_text = records.groupBy("insuranceId").agg(_count("records")).withColumn("value", parse_int32("insuranceId"))
    known = lookup_side(insurers_conformed.select(F.col("id").alias("__id")).where(F.col("__id").isNotNull()).distinct())
    return per_text.join(known, per_text["value"] == known["__id"], "left_anti").select("insuranceId", "value", "records")


def branch_code_near_misses(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Missing branch codes paired with branch codes that share their normal form.

    The normal form trims ASCII white space, upper-cases ASCII letters and
    drops leading zeros. Matching stays exact everywhere else; this only
    guides fixes of the data.
    """
    missing = unmatched_branch_codes(records, branches).where(F.col("branchCode").isNotNull())
    missing = missing.withColumn("__nf", code_normal_form("branchCode"))
    codes = branches.select("code").where(F.col("code").isNotNull()).distinct().withColumn("__nf", code_normal_form("code"))
    pairs = missing.where(F.col("__nf") != "").join(codes.where(F.col("__nf") != ""), "__nf")
    return pairs.select("branchCode", "code", "records")


def dimension_duplicate_keys(branches: DataFrame, insurers_conformed: DataFrame) -> DataFrame:
    """Lookup keys held by more than one row, which make records fan out."""
    br = (
        branches.where(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("key"))
        .agg(_count("rows"))
        .select(F.lit("branch").alias("dimension"), "key", "rows")
    )
    ins = (
        insurers_conformed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(_count("rows"))
        .select(F.lit("insurance").alias("dimension"), F.col("id").cast("string").alias("key"), "rows")
    )
    return br.unionByName(ins).where(F.col("rows") > 1)


def dimension_conflicting_duplicates(branches: DataFrame, insurers_conformed: DataFrame) -> DataFrame:
    """Repeated lookup keys whose rows disagree, so that a fanned-out record gets different documents.

    ``variants`` counts the distinct entity values held under the key (a
    null field is a value like any other); exact copies are one variant.
    """
    br = (
        branches.where(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("key"))
        .agg(_count("rows"), F.countDistinct(F.struct("legalName", "town", "country")).alias("variants"))
        .select(F.lit("branch").alias("dimension"), "key", "rows", "variants")
    )
    ins = (
        insurers_conformed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(_count("rows"), F.countDistinct(F.struct("companyName")).alias("variants"))
        .select(F.lit("insurance").alias("dimension"), F.col("id").cast("string").alias("key"), "rows", "variants")
    )
    return br.unionByName(ins).where(F.col("variants") > 1)


def dimension_key_problems(branches: DataFrame, insurers_raw: DataFrame) -> DataFrame:
    """Lookup rows whose key can never match as intended, counted per raw key and problem."""
    code = F.col("code")
    br = branches.select(
        F.lit("branch").alias("dimension"),
        code.alias("rawKey"),
        F.when(code.isNull(), "null_key").when(code != trim_ascii(code), "white_space").alias("problem"),
    )
    raw_id = F.col("id").cast("string")
    ins = insurers_raw.select(
        F.lit("insurance").alias("dimension"),
        raw_id.alias("rawKey"),
        F.when(raw_id.isNull(), "null_key").when(parse_int32(raw_id).isNull(), "not_an_integer").alias("problem"),
    )
    return (
        br.unionByName(ins)
        .where(F.col("problem").isNotNull())
        .groupBy("dimension", "rawKey", "problem")
        .agg(_count("rows"))
    )


def insurance_id_quarantine(records_raw: DataFrame) -> DataFrame:
    """Extract lines whose insurance id is present but is not a valid 32-bit integer."""
    raw = F.col("insuranceId")
    return records_raw.where(raw.isNotNull() & parse_int32(raw).isNull()).select(
        "sourceFile", "lineNo", "insuranceId", "branchCode"
    )


def duplicate_input_rows(records_raw: DataFrame, lines_per_task: int = 1_000_000) -> DataFrame:
    """Extract lines (file and line number) loaded more than once.

    Most lines are groups of their own, so counting before the shuffle would save nothing and hold a whole input
    split's lines in memory. They are dealt out first, about ``lines_per_task`` to a task.
    """
    line = ["sourceFile", "lineNo"]
    dealt = records_raw.select(*line).repartition(records_raw.count() // lines_per_task + 1, *line)
    return dealt.groupBy(*line).agg(_count("copies")).where(F.col("copies") > 1)


def unused_branches(branches: DataFrame, records: DataFrame) -> DataFrame:
    """Branch codes that no extract record refers to, with their row counts."""
    per_code = branches.where(F.col("code").isNotNull()).groupBy("code").agg(_count("rows"))
    used = records.select(F.col("branchCode").alias("__code")).where(F.col("__code").isNotNull()).distinct()
    return per_code.join(used, per_code["code"] == used["__code"], "left_anti")


def unmatched_code_cardinality(records: DataFrame, branches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per extract file, a HyperLogLog estimate of its distinct non-null missing branch codes.

    Records are reduced to the distinct codes of each file before they meet the
    lookup, so a code that many records carry is joined once per file. The
    estimate is within a few ``rsd``.
    """
    known = lookup_side(branches.select(F.col("code").alias("__code")).where(F.col("__code").isNotNull()).distinct())
    codes = records.select("sourceFile", "branchCode").where(F.col("branchCode").isNotNull()).distinct()
    missing = codes.join(known, F.col("branchCode") == known["__code"], "left_anti")
    return missing.groupBy("sourceFile").agg(
        F.approx_count_distinct("branchCode", rsd).cast("double").alias("distinct_estimate")
    )


def fanout_lines(records: DataFrame, insurers_conformed: DataFrame, branches: DataFrame) -> DataFrame:
    """Extract lines whose translation yields more envelopes than the line has copies.

    ``records`` are conformed and keep ``sourceFile`` and ``lineNo``. A copy's
    envelope count is the product of its matches in each lookup (one for a
    miss), so no fanned-out row is built.
    """
    matched = with_match_counts(records, insurers_conformed, branches).where(envelopes() > 1)
    return matched.groupBy("sourceFile", "lineNo").agg(_count("copies"), F.sum(envelopes()).alias("envelopes"))
