"""Queries over the lookup chain: the envelope steps, the chain's outputs and counts by outcome.

Every function takes ``(spark, folder)``, reads the Parquet tables
``legacy_records``, ``insurers`` and ``branches`` from ``folder`` and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
and are the tests' reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.functions.json import json_body, json_line
from record_bridge.model import ADMINISTRATIVE, LEGACY_RECORD
from record_bridge.operators import counting as C
from record_bridge.operators.envelope import (
    OUTCOMES,
    conform_schema,
    error_texts,
    filter_errors,
    filter_successes,
    flatten_dead_letters,
    flatten_documents,
    init_envelope,
    project_document,
)
from record_bridge.operators.reports import fanout_lines
from record_bridge.operators.translators import (
    adapt_and_split,
    branch_code_present_rule,
    branch_decoder,
    insurance_resolver,
    translator_chain,
)
from record_bridge.plans.sql import CHAIN_CTES, ENVELOPE_SELECT, ERRORS_IB, FLAT_SELECT, OUTCOME, int32
from record_bridge.sources.csv import conform_branches, conform_insurers, conform_legacy_records
from record_bridge.sources.tables import read_table


def legacy(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return conform_legacy_records(read_table(spark, folder, "legacy_records"), keep)


def insurers(spark: SparkSession, folder: str) -> DataFrame:
    return conform_insurers(read_table(spark, folder, "insurers"))


def branches(spark: SparkSession, folder: str) -> DataFrame:
    return conform_branches(read_table(spark, folder, "branches"))


def envelopes(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return init_envelope(legacy(spark, folder, keep), ADMINISTRATIVE, keep)


def lookups(spark: SparkSession, folder: str, branch_first: bool = False):
    ins = insurance_resolver(insurers(spark, folder))
    br = branch_decoder(branches(spark, folder))
    return [br, ins] if branch_first else [ins, br]


def chain(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Envelopes after the insurance lookup and then the branch lookup."""
    return translator_chain(lookups(spark, folder))(envelopes(spark, folder, keep))


# --- the envelope steps ---------------------------------------------------------------------------


def conformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy records bound by name: code text unchanged, insurance id read as a 32-bit integer."""
    return conform_schema(read_table(spark, folder, "legacy_records"), LEGACY_RECORD)


CONFORMED_RECORDS_SQL = f"SELECT branchCode, {int32('insuranceId')} AS insuranceId FROM legacy_records"


def initial_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every conformed record wrapped with empty slots and an empty error list."""
    return envelopes(spark, folder)


INITIAL_ENVELOPES_SQL = f"""
SELECT {{'branchCode': branchCode, 'insuranceId': {int32('insuranceId')}}} AS legacyAdministrativeDocument,
  NULL::STRUCT(code VARCHAR, legalName VARCHAR, town VARCHAR, country VARCHAR) AS branch,
  NULL::STRUCT(id INTEGER, companyName VARCHAR) AS insurance,
  []::STRUCT(translatorDescription VARCHAR)[] AS translationErrors
FROM legacy_records"""


def insurance_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes after the insurance lookup alone."""
    return insurance_resolver(insurers(spark, folder))(envelopes(spark, folder))


INSURANCE_LOOKUP_SQL = f"""
WITH l AS (SELECT branchCode, {int32('insuranceId')} AS insuranceId FROM legacy_records),
i AS (SELECT {int32('id')} AS id, companyName FROM insurers WHERE {int32('id')} IS NOT NULL)
SELECT {{'branchCode': l.branchCode, 'insuranceId': l.insuranceId}} AS legacyAdministrativeDocument,
  NULL::STRUCT(code VARCHAR, legalName VARCHAR, town VARCHAR, country VARCHAR) AS branch,
  CASE WHEN i.id IS NOT NULL THEN {{'id': i.id, 'companyName': i.companyName}} END AS insurance,
  CASE WHEN i.id IS NULL THEN [{{'translatorDescription': 'Translator responsible for adding insurance information'}}]
       ELSE []::STRUCT(translatorDescription VARCHAR)[] END AS translationErrors
FROM l LEFT JOIN i ON l.insuranceId = i.id"""


def branch_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes after the branch lookup alone."""
    return branch_decoder(branches(spark, folder))(envelopes(spark, folder))


BRANCH_LOOKUP_SQL = f"""
WITH l AS (SELECT branchCode, {int32('insuranceId')} AS insuranceId FROM legacy_records),
b AS (SELECT code, legalName, town, country FROM branches WHERE code IS NOT NULL)
SELECT {{'branchCode': l.branchCode, 'insuranceId': l.insuranceId}} AS legacyAdministrativeDocument,
  CASE WHEN b.code IS NOT NULL THEN {{'code': b.code, 'legalName': b.legalName, 'town': b.town, 'country': b.country}} END AS branch,
  NULL::STRUCT(id INTEGER, companyName VARCHAR) AS insurance,
  CASE WHEN b.code IS NULL THEN [{{'translatorDescription': 'Translator responsible for decoding branch information from free text'}}]
       ELSE []::STRUCT(translatorDescription VARCHAR)[] END AS translationErrors
FROM l LEFT JOIN b ON l.branchCode = b.code"""


def chained_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes after insurance, then branch lookups, without short circuit."""
    return chain(spark, folder)


CHAINED_ENVELOPES_SQL = f"WITH {CHAIN_CTES} SELECT {ENVELOPE_SELECT} FROM c"


def chain_error_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each chain row's input with its error texts in append order."""
    c = chain(spark, folder)
    inp = ADMINISTRATIVE.input_column
    return c.select(F.col(f"{inp}.branchCode").alias("branchCode"), F.col(f"{inp}.insuranceId").alias("insuranceId"),
                    error_texts().alias("errors"))


CHAIN_ERROR_LISTS_SQL = f"WITH {CHAIN_CTES} SELECT branchCode, insuranceId, {ERRORS_IB} AS errors FROM c"


def failed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Chain rows with at least one error, whole: the dead letters."""
    return filter_errors(chain(spark, folder))


FAILED_ENVELOPES_SQL = f"WITH {CHAIN_CTES} SELECT {ENVELOPE_SELECT} FROM c WHERE NOT (ins_hit AND br_hit)"


def clean_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Chain rows without errors."""
    return filter_successes(chain(spark, folder))


CLEAN_ENVELOPES_SQL = f"WITH {CHAIN_CTES} SELECT {ENVELOPE_SELECT} FROM c WHERE ins_hit AND br_hit"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Administrative documents: the branch and insurer of every clean envelope."""
    return project_document(filter_successes(chain(spark, folder)))


DOCUMENTS_SQL = f"""WITH {CHAIN_CTES}
SELECT {{'code': code, 'legalName': legalName, 'town': town, 'country': country}} AS branch,
       {{'id': id, 'companyName': companyName}} AS insurance
FROM c WHERE ins_hit AND br_hit"""


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input records, documents and dead letters in one row, from a single scan of the extract.

    Each record joins the per-key row counts of the lookups; its envelope
    count follows from them, so no fanned-out row is built.
    """
    counted = C.with_match_counts(legacy(spark, folder), insurers(spark, folder), branches(spark, folder))
    return counted.agg(
        F.count(F.lit(1)).alias("input_records"),
        F.coalesce(F.sum(F.when(C.is_document(), C.envelopes())), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.sum(F.when(~C.is_document(), C.envelopes())), F.lit(0)).cast("long").alias("dead_letters"),
    )


SPLIT_COUNTS_SQL = f"""WITH {CHAIN_CTES}
SELECT (SELECT count(*) FROM legacy_records) AS input_records,
       count(*) FILTER (WHERE ins_hit AND br_hit) AS documents,
       count(*) FILTER (WHERE NOT (ins_hit AND br_hit)) AS dead_letters
FROM c"""


def _short_rows(c: DataFrame) -> DataFrame:
    inp = ADMINISTRATIVE.input_column
    return c.select(
        F.col(f"{inp}.branchCode").alias("branchCode"),
        F.col(f"{inp}.insuranceId").alias("insuranceId"),
        F.col("branch.code").alias("code"),
        F.col("insurance.id").alias("id"),
        error_texts().alias("errors"),
    )


def validated_chain(spark: SparkSession, folder: str) -> DataFrame:
    """A user rule on the branch code chained before both lookups; its failures join theirs."""
    run = translator_chain([branch_code_present_rule(), *lookups(spark, folder)])
    return _short_rows(run(envelopes(spark, folder)))


VALIDATED_CHAIN_SQL = f"""WITH {CHAIN_CTES}
SELECT branchCode, insuranceId, code, id,
  list_concat(CASE WHEN branchCode IS NULL OR trim(branchCode, {'chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)'}) = ''
                   THEN ['Translator responsible for validating the branch code'] ELSE []::VARCHAR[] END, {ERRORS_IB}) AS errors
FROM c"""


def branch_first(spark: SparkSession, folder: str) -> DataFrame:
    """The two lookups in the opposite order: only the error order changes."""
    run = translator_chain(lookups(spark, folder, branch_first=True))
    return _short_rows(run(envelopes(spark, folder)))


BRANCH_FIRST_SQL = f"""WITH {CHAIN_CTES}
SELECT branchCode, insuranceId, code, id,
  list_concat(CASE WHEN br_hit THEN []::VARCHAR[] ELSE ['Translator responsible for decoding branch information from free text'] END,
              CASE WHEN ins_hit THEN []::VARCHAR[] ELSE ['Translator responsible for adding insurance information'] END) AS errors
FROM c"""


def document_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON body of every document as the document service receives it, nulls written out."""
    return documents(spark, folder).select(json_body("branch", "insurance").alias("body"))


DOCUMENT_BODIES_SQL = f"""WITH {CHAIN_CTES}
SELECT to_json({{'branch': {{'code': code, 'legalName': legalName, 'town': town, 'country': country}},
                 'insurance': {{'id': id, 'companyName': companyName}}}})::VARCHAR AS body
FROM c WHERE ins_hit AND br_hit"""


def dead_letter_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed envelope as the compact JSON line stored in dead-letter files, nulls left out."""
    return filter_errors(chain(spark, folder)).select(json_line(*ADMINISTRATIVE.envelope_columns).alias("line"))


def _field(name: str, value: str, text: bool = True) -> str:
    rendered = f"to_json({value})::VARCHAR" if text else f"CAST({value} AS VARCHAR)"
    return f"""CASE WHEN {value} IS NOT NULL THEN '"{name}":' || {rendered} END"""


# The same lines built as text: DuckDB's to_json always writes nulls out.
DEAD_LETTER_LINES_SQL = f"""WITH {CHAIN_CTES}
SELECT '{{"legacyAdministrativeDocument":{{' || concat_ws(',', {_field('branchCode', 'branchCode')}, {_field('insuranceId', 'insuranceId', False)}) || '}}'
  || CASE WHEN br_hit THEN ',"branch":{{' || concat_ws(',', {_field('code', 'code')}, {_field('legalName', 'legalName')},
                                                       {_field('town', 'town')}, {_field('country', 'country')}) || '}}' ELSE '' END
  || CASE WHEN ins_hit THEN ',"insurance":{{' || concat_ws(',', {_field('id', 'id', False)}, {_field('companyName', 'companyName')}) || '}}' ELSE '' END
  || ',"translationErrors":[' || array_to_string(list_transform({ERRORS_IB}, lambda x: '{{"translatorDescription":' || to_json(x)::VARCHAR || '}}'), ',') || ']}}' AS line
FROM c WHERE NOT (ins_hit AND br_hit)"""


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Chain rows per outcome, all four outcomes present, zero counts included."""
    counted = C.with_match_counts(legacy(spark, folder), insurers(spark, folder), branches(spark, folder))
    counts = C.outcome_counts(counted)
    labels = spark.range(1).select(F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome"))
    return labels.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce("envelopes", F.lit(0)).cast("long").alias("envelopes")
    )


OUTCOME_COUNTS_SQL = f"""WITH {CHAIN_CTES},
o AS (SELECT unnest(['document', 'insurance_only', 'branch_only', 'both']) AS outcome),
n AS (SELECT {OUTCOME} AS outcome, count(*) AS envelopes FROM c GROUP BY 1)
SELECT o.outcome, coalesce(n.envelopes, 0)::BIGINT AS envelopes FROM o LEFT JOIN n USING (outcome)"""


def outcome_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Chain rows per extract file and outcome."""
    counted = C.with_match_counts(legacy(spark, folder, keep=("sourceFile",)), insurers(spark, folder), branches(spark, folder))
    return C.outcome_counts(counted, ("sourceFile",)).withColumn("envelopes", F.col("envelopes").cast("long"))


OUTCOME_COUNTS_PER_FILE_SQL = f"""WITH {CHAIN_CTES}
SELECT sourceFile, {OUTCOME} AS outcome, count(*) AS envelopes FROM c GROUP BY 1, 2"""


def documents_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered documents per branch code.

    A document's branch code equals its record's code (the match is exact),
    so documents are summed per record code from the per-key match counts;
    partial aggregation absorbs hot branches.
    """
    counted = C.with_match_counts(legacy(spark, folder), insurers(spark, folder), branches(spark, folder))
    return (
        counted.where(C.is_document())
        .groupBy(F.col("branchCode").alias("code"))
        .agg(F.sum(C.envelopes()).cast("long").alias("documents"))
    )


DOCUMENTS_PER_BRANCH_SQL = f"""WITH {CHAIN_CTES}
SELECT code, count(*) AS documents FROM c WHERE ins_hit AND br_hit GROUP BY 1"""


def documents_per_insurer(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered documents per insurer id, summed per record id from the per-key match counts."""
    counted = C.with_match_counts(legacy(spark, folder), insurers(spark, folder), branches(spark, folder))
    return (
        counted.where(C.is_document())
        .groupBy(F.col("insuranceId").alias("id"))
        .agg(F.sum(C.envelopes()).cast("long").alias("documents"))
    )


DOCUMENTS_PER_INSURER_SQL = f"""WITH {CHAIN_CTES}
SELECT id, count(*) AS documents FROM c WHERE ins_hit AND br_hit GROUP BY 1"""


def fanout_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines whose translation yields more envelopes than the line has copies."""
    return fanout_lines(legacy(spark, folder, keep=("sourceFile", "lineNo")), insurers(spark, folder), branches(spark, folder))


FANOUT_RECORDS_SQL = f"""WITH {CHAIN_CTES},
cp AS (SELECT sourceFile, lineNo, count(*) AS copies FROM legacy_records GROUP BY 1, 2),
ev AS (SELECT sourceFile, lineNo, count(*) AS envelopes FROM c GROUP BY 1, 2)
SELECT cp.sourceFile, cp.lineNo, copies, envelopes FROM cp JOIN ev USING (sourceFile, lineNo) WHERE envelopes > copies"""


def translated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Which legacy records translate, and into what: documents and dead letters as flat rows."""
    split = adapt_and_split(envelopes(spark, folder), lookups(spark, folder))
    return flatten_documents(split.documents).unionByName(flatten_dead_letters(split.dead_letters))


TRANSLATED_ROWS_SQL = f"WITH {CHAIN_CTES} SELECT {FLAT_SELECT} FROM c"
