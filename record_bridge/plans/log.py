"""Queries over the scored log as a table: scans, backlog, summaries and message decoding.

Every function takes ``(spark, folder)`` and reads ``scored_log`` (and, for
translations, ``insurers`` and ``branches``) from ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.model import LEGACY_RECORD
from record_bridge.operators import counting as C
from record_bridge.operators import scored_log as L
from record_bridge.plans.sql import LOOKUP_CTES, OUTCOME
from record_bridge.plans.translation import branches, insurers
from record_bridge.session import new_run_dir
from record_bridge.sources.tables import read_table

# Key pattern and closed score range of the replay and range-scan queries.
REPLAY_PATTERN = "legacy:docs:0*"
REPLAY_START = 1795000000000.0
REPLAY_END = 1796000000000.0
# Committed stream position of the backlog queries: 2026-12-01 00:00:00 UTC.
COMMITTED_POSITION = 1796083200000.0


def log_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_log")


def score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Members of keys matching ``legacy:docs:0*`` with scores in the replay range, ends included."""
    return L.score_range_scan(log_table(spark, folder), REPLAY_PATTERN, REPLAY_START, REPLAY_END)


SCORE_RANGE_SQL = f"""
SELECT key, member, score FROM scored_log
WHERE key LIKE 'legacy:docs:0%' AND score >= {REPLAY_START} AND score <= {REPLAY_END}"""


def backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Highest score at or above the committed position and how many members lie there."""
    return L.high_water_mark(log_table(spark, folder), COMMITTED_POSITION)


BACKLOG_SQL = f"SELECT max(score) AS max_score, count(*) AS members FROM scored_log WHERE score >= {COMMITTED_POSITION}"


def backlog_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return L.high_water_mark_per_key(log_table(spark, folder), COMMITTED_POSITION)


BACKLOG_PER_KEY_SQL = f"""
SELECT key, count(*) AS members, max(score) AS max_score FROM scored_log WHERE score >= {COMMITTED_POSITION} GROUP BY key"""


def key_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.key_summary(log_table(spark, folder))


KEY_SUMMARY_SQL = """
SELECT key, count(*) AS members, min(score) AS min_score, max(score) AS max_score,
       min(addedAt) AS first_added, max(addedAt) AS last_added
FROM scored_log GROUP BY key"""


def tied_scores(spark: SparkSession, folder: str) -> DataFrame:
    return L.tied_scores(log_table(spark, folder))


TIED_SCORES_SQL = "SELECT score, count(*) AS members FROM scored_log GROUP BY score HAVING count(*) > 1"


def unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the whole store outside the document, audit and retry families, which a stream of all keys reads too."""
    members = log_table(spark, folder).select("key").unionAll(read_table(spark, folder, "other_sets").select("key"))
    known = F.col("key").rlike("^legacy:docs:[0-9]{2}\\z") | F.col("key").isin("legacy:audit", "legacy:retry")
    return members.where(~known).groupBy("key").agg(F.count("*").alias("members"))


UNKNOWN_KEYS_SQL = """
SELECT key, count(*) AS members FROM (SELECT key FROM scored_log UNION ALL SELECT key FROM other_sets)
WHERE NOT regexp_full_match(key, 'legacy:docs:[0-9][0-9]|legacy:audit|legacy:retry') GROUP BY key"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_arrivals(log_table(spark, folder))


LATE_ARRIVALS_SQL = """
SELECT key, member, score, addedAt, prior_max FROM (
  SELECT key, member, score, addedAt,
         max(score) OVER (ORDER BY epoch_us(addedAt) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM scored_log)
WHERE score < prior_max"""


def late_arrivals_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_arrivals_per_key(log_table(spark, folder))


LATE_ARRIVALS_PER_KEY_SQL = f"""
SELECT key, count(*) AS late_members, max(prior_max - score) AS max_gap FROM ({LATE_ARRIVALS_SQL}) GROUP BY key"""


def lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.lag_quantiles(log_table(spark, folder))


def decoded_log(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy records of every log message, with the key and score of the member carrying them."""
    return L.decode_log(log_table(spark, folder), LEGACY_RECORD, ("key", "score"))


# DuckDB statement of the message decoding rules, one row per record with its member's key and score.
DECODED_RECORDS_CTE = """
m AS (SELECT key, member, score FROM scored_log WHERE trim(member, chr(32)||chr(9)||chr(10)||chr(13)) <> ''),
v AS (SELECT key, member, score, json_valid(member) AS ok,
             CASE WHEN json_valid(member) THEN json_type(member::JSON) END AS t FROM m),
e AS (
  SELECT key, member, score, NULL::JSON AS r FROM v WHERE NOT ok OR t NOT IN ('OBJECT', 'ARRAY')
  UNION ALL SELECT key, member, score, member::JSON FROM v WHERE ok AND t = 'OBJECT'
  UNION ALL SELECT key, member, score, unnest(json_extract(member::JSON, '$[*]')) FROM v WHERE ok AND t = 'ARRAY'),
d AS (
  SELECT key, member, score,
    CASE WHEN json_type(r, '$.branchCode') = 'VARCHAR' THEN json_extract_string(r, '$.branchCode')
         WHEN json_type(r, '$.branchCode') IS NULL OR json_type(r, '$.branchCode') = 'NULL' THEN NULL
         ELSE json_extract(r, '$.branchCode')::VARCHAR END AS branchCode,
    CASE WHEN json_type(r, '$.insuranceId') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(r, '$.insuranceId')::VARCHAR AS INTEGER) END AS insuranceId
  FROM e)"""

DECODED_LOG_SQL = f"WITH {DECODED_RECORDS_CTE} SELECT key, score, branchCode, insuranceId FROM d"


def message_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and JSON types the producers of each sorted set really send."""
    return L.message_shapes(log_table(spark, folder))


MESSAGE_SHAPES_SQL = """
WITH m AS (SELECT key, member::JSON AS j FROM scored_log WHERE json_valid(member)),
o AS (SELECT key, j FROM m WHERE json_type(j) = 'OBJECT' UNION ALL
      SELECT key, j FROM (SELECT key, unnest(json_extract(j, '$[*]')) AS j FROM m WHERE json_type(j) = 'ARRAY') WHERE json_type(j) = 'OBJECT'),
f AS (SELECT key, field, json_extract(j, '$."' || field || '"') AS v FROM (SELECT key, j, unnest(json_keys(j)) AS field FROM o))
SELECT key, field,
       CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' ELSE CASE WHEN json_type(v) <> 'DOUBLE' AND TRY_CAST(v::VARCHAR AS INTEGER) IS NOT NULL THEN 'int' ELSE 'number' END END AS type,
       count(*) AS records
FROM f GROUP BY ALL"""


def message_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Members giving no usable record, written to a quarantine table and read back from it."""
    path = new_run_dir(spark, "log-quarantine")
    problems = L.message_problems(log_table(spark, folder))
    problems.write.parquet(path)
    return spark.read.schema(problems.schema).parquet(path)


MESSAGE_PROBLEMS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
nf AS (SELECT key, member, bool_or(branchCode IS NULL AND insuranceId IS NULL) AS none FROM d GROUP BY 1, 2),
p AS (
  SELECT s.key, s.member, s.score,
    CASE WHEN trim(s.member, chr(32)||chr(9)||chr(10)||chr(13)) = '' THEN 'empty'
         WHEN NOT json_valid(s.member) THEN 'malformed'
         WHEN json_type(s.member::JSON) NOT IN ('OBJECT', 'ARRAY') THEN 'malformed'
         WHEN json_type(s.member::JSON) = 'ARRAY' AND json_array_length(s.member::JSON) = 0 THEN 'empty'
         WHEN nf.none THEN 'no_fields' END AS problem
  FROM scored_log s LEFT JOIN nf ON s.key = nf.key AND s.member = nf.member)
SELECT key, member, score, problem FROM p WHERE problem IS NOT NULL"""


def outcome_counts_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Translated log envelopes per sorted-set key and outcome, counted from per-key match counts."""
    records = L.decode_log(log_table(spark, folder), LEGACY_RECORD, ("key",))
    counted = C.with_match_counts(records, insurers(spark, folder), branches(spark, folder))
    return C.outcome_counts(counted, ("key",)).withColumn("envelopes", F.col("envelopes").cast("long"))


OUTCOME_COUNTS_PER_KEY_SQL = f"""WITH {DECODED_RECORDS_CTE},
l AS (SELECT key, branchCode, insuranceId FROM d),
{LOOKUP_CTES}
SELECT key, {OUTCOME} AS outcome, count(*) AS envelopes FROM c GROUP BY 1, 2"""
