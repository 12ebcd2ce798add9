"""Building blocks of the DuckDB reference SQL that the tests compare queries with.

Each reference statement reads the tables as views named after them
(``legacy_records``, ``branches``, ``insurers``, ``scored_log``).
"""

from __future__ import annotations

# ASCII white space (space, tab, line feed, carriage return, vertical tab, form feed) for DuckDB's trim.
WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"


def int32(expr: str) -> str:
    """DuckDB form of the 32-bit integer reading of a text column."""
    t = f"trim({expr}, {WS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


INSURANCE_ERROR_SQL = "'Translator responsible for adding insurance information'"
BRANCH_ERROR_SQL = "'Translator responsible for decoding branch information from free text'"

LOOKUP_CTES = f"""
i AS (SELECT {int32('id')} AS id, companyName FROM insurers WHERE {int32('id')} IS NOT NULL),
b AS (SELECT code, legalName, town, country FROM branches WHERE code IS NOT NULL),
c AS (
  SELECT l.*, b.code, b.legalName, b.town, b.country, i.id, i.companyName,
         i.id IS NOT NULL AS ins_hit, b.code IS NOT NULL AS br_hit
  FROM l LEFT JOIN i ON l.insuranceId = i.id LEFT JOIN b ON l.branchCode = b.code
)"""

# Conformed inputs and the two-lookup chain, flat: one row per chain row with hit flags.
CHAIN_CTES = f"""
l AS (SELECT branchCode, {int32('insuranceId')} AS insuranceId, sourceFile, lineNo FROM legacy_records),
{LOOKUP_CTES}"""

ERRORS_IB = (
    f"list_concat(CASE WHEN ins_hit THEN []::VARCHAR[] ELSE [{INSURANCE_ERROR_SQL}] END, "
    f"CASE WHEN br_hit THEN []::VARCHAR[] ELSE [{BRANCH_ERROR_SQL}] END)"
)

OUTCOME = (
    "CASE WHEN ins_hit AND br_hit THEN 'document' WHEN NOT ins_hit AND NOT br_hit THEN 'both' "
    "WHEN NOT ins_hit THEN 'insurance_only' ELSE 'branch_only' END"
)

ENVELOPE_SELECT = f"""
  {{'branchCode': branchCode, 'insuranceId': insuranceId}} AS legacyAdministrativeDocument,
  CASE WHEN br_hit THEN {{'code': code, 'legalName': legalName, 'town': town, 'country': country}} END AS branch,
  CASE WHEN ins_hit THEN {{'id': id, 'companyName': companyName}} END AS insurance,
  list_transform({ERRORS_IB}, lambda x: {{'translatorDescription': x}}) AS translationErrors"""

# Both outputs of a run as flat rows, from the chain CTE ``c``.
FLAT_SELECT = f"""
  CASE WHEN ins_hit AND br_hit THEN 'document' ELSE 'dead_letter' END AS outcome,
  CASE WHEN ins_hit AND br_hit THEN NULL ELSE branchCode END AS branchCode,
  CASE WHEN ins_hit AND br_hit THEN NULL ELSE insuranceId END AS insuranceId,
  code, legalName, town, country, id, companyName, {ERRORS_IB} AS errors"""
