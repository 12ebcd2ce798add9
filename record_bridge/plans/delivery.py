"""Queries that run the sinks over the Parquet tables and read back what they wrote.

Documents go to a transport that records every POST, so the
delivered bodies can be read back; dead letters go to a new folder. Both
live in fresh folders under the session's work folder.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.operators.envelope import filter_errors, filter_successes, project_document
from record_bridge.operators.scored_log import skipped_members
from record_bridge.plans.batch import Delivery, document_bodies, log_translation_job, read_outputs
from record_bridge.plans.log import DECODED_RECORDS_CTE, REPLAY_END, REPLAY_PATTERN, REPLAY_START, log_table
from record_bridge.plans.sql import CHAIN_CTES, ENVELOPE_SELECT, FLAT_SELECT, LOOKUP_CTES
from record_bridge.plans.translation import branches, chain, insurers
from record_bridge.session import new_run_dir
from record_bridge.sinks.dead_letters import read_dead_letters, write_dead_letters
from record_bridge.sinks.http import DeliveryPolicy, deliver, deliver_or_store, read_recorded_posts, read_refused


def recording_url(spark: SparkSession, name: str) -> str:
    """A fresh URL in the shared work folder whose transport records the POSTs it receives."""
    path = new_run_dir(spark, name)
    return path if urlparse(path).scheme else f"file://{path}"


def delivered_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """POST every document, then group the bodies the endpoint received."""
    url = recording_url(spark, "posts")
    documents = project_document(filter_successes(chain(spark, folder)))
    deliver(document_bodies(documents), url)
    return read_recorded_posts(spark, url).groupBy("body").agg(F.count(F.lit(1)).alias("copies"))


DELIVERED_BODIES_SQL = f"""WITH {CHAIN_CTES}
SELECT to_json({{'branch': {{'code': code, 'legalName': legalName, 'town': town, 'country': country}},
                 'insurance': {{'id': id, 'companyName': companyName}}}})::VARCHAR AS body, count(*) AS copies
FROM c WHERE ins_hit AND br_hit GROUP BY 1"""


def written_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write the failed envelopes to a new folder and read them back with the envelope schema."""
    path = new_run_dir(spark, "dead-letters")
    write_dead_letters(filter_errors(chain(spark, folder)), path)
    return read_dead_letters(spark, path)


WRITTEN_DEAD_LETTERS_SQL = f"WITH {CHAIN_CTES} SELECT {ENVELOPE_SELECT} FROM c WHERE NOT (ins_hit AND br_hit)"


def _log_job(spark: SparkSession, folder: str, log: DataFrame | None = None, **scope) -> DataFrame:
    url = recording_url(spark, "posts")
    dead = new_run_dir(spark, "dead-letters")
    log_translation_job(
        log_table(spark, folder) if log is None else log, insurers(spark, folder), branches(spark, folder),
        dead_letter_path=dead, delivery=Delivery(url), **scope,
    )
    return read_outputs(spark, dead, url)


def log_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the whole scored log in one batch; both outputs read back."""
    return _log_job(spark, folder)


def log_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Re-translate the members of ``legacy:docs:0*`` in the replay score range; outputs read back."""
    return _log_job(spark, folder, key_pattern=REPLAY_PATTERN, start=REPLAY_START, end=REPLAY_END)


def skipped_member_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Translate and deliver the members that the daily stream skipped because they came below its position."""
    return _log_job(spark, folder, skipped_members(log_table(spark, folder)))


SKIPPED_MEMBERS_CTE = """
days AS (SELECT epoch_us(addedAt) // 86400000000 AS day, max(score) FILTER (WHERE score >= 0) AS top FROM scored_log GROUP BY 1),
skipped AS (SELECT s.* FROM scored_log s
            WHERE score < 0 OR score <= (SELECT max(top) FROM days WHERE day < epoch_us(s.addedAt) // 86400000000))"""

SKIPPED_MEMBER_CATCHUP_SQL = f"""WITH {SKIPPED_MEMBERS_CTE}, {DECODED_RECORDS_CTE.replace("FROM scored_log", "FROM skipped")},
l AS (SELECT branchCode, insuranceId FROM d),
{LOOKUP_CTES}
SELECT {FLAT_SELECT} FROM c"""


def deliver_in_two_runs(spark: SparkSession, folder: str, first_transport: Callable, first_policy: DeliveryPolicy) -> DataFrame:
    """Deliver the extract's documents although the service refuses some; a second run sends those alone.

    Returns each distinct body, its copies and the run in which the service took it. ``first_transport``
    is the service as it is in the first run, ``first_policy`` how often it is asked.
    """
    refused, urls = new_run_dir(spark, "refused"), [recording_url(spark, f"posts-{run}") for run in (1, 2)]
    bodies = document_bodies(project_document(filter_successes(chain(spark, folder))))
    deliver_or_store(bodies, urls[0], refused, first_policy, first_transport)
    deliver(read_refused(spark, refused).select("body"), urls[1])
    runs = [read_recorded_posts(spark, url).select("body", F.lit(run).alias("run")) for run, url in enumerate(urls, 1)]
    return runs[0].unionByName(runs[1]).groupBy("body", "run").agg(F.count(F.lit(1)).alias("copies")).select("body", "copies", "run")


DELIVERED_IN_TWO_RUNS_SQL = f"""SELECT body, copies, CASE WHEN CAST(body->'insurance'->>'id' AS INTEGER) % 2 = 0 THEN 2 ELSE 1 END AS run
FROM ({DELIVERED_BODIES_SQL})"""


LOG_BACKFILL_SQL = f"""WITH {DECODED_RECORDS_CTE},
l AS (SELECT branchCode, insuranceId FROM d),
{LOOKUP_CTES}
SELECT {FLAT_SELECT} FROM c"""

LOG_REPLAY_SQL = f"""WITH {DECODED_RECORDS_CTE},
l AS (SELECT branchCode, insuranceId FROM d
      WHERE key LIKE 'legacy:docs:0%' AND score >= {REPLAY_START} AND score <= {REPLAY_END}),
{LOOKUP_CTES}
SELECT {FLAT_SELECT} FROM c"""
