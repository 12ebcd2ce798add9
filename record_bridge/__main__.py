"""Command line: run the batch job, a log backfill or replay, or the streaming job.

    python -m record_bridge batch --extracts DIR --insurers CSV --branches CSV \\
        --dead-letters DIR --url URL
    python -m record_bridge backfill --log DIR --insurers CSV --branches CSV \\
        --dead-letters DIR --url URL [--keys GLOB --start S --end E]
    python -m record_bridge stream --log DIR --insurers CSV --branches CSV \\
        --dead-letters DIR --checkpoints DIR --url URL [--keys GLOB --start S --closed --once]
    python -m record_bridge stream --client MODULE:FUNCTION [--client-option NAME=VALUE] ...

Under spark-submit the cluster's session settings apply; run alone, a local
session is started.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from record_bridge.model import LEGACY_RECORD
from record_bridge.operators import branch_decoder, init_envelope, insurance_resolver
from record_bridge.plans.batch import Delivery, batch_translation_job, log_translation_job
from record_bridge.session import pickle_by_value
from record_bridge.sinks.http import DeliveryPolicy
from record_bridge.sources.csv import load_branches_csv, load_insurers_csv
from record_bridge.streaming.jobs import start_stream_translation
from record_bridge.streaming.log_stream import read_scored_log, read_sorted_sets


def _client_factory(spec: str) -> Callable:
    """The function that ``module:function`` names; it travels to the Python workers with its module."""
    module, _, function = spec.partition(":")
    found = importlib.import_module(module)
    pickle_by_value(found)
    return getattr(found, function)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="record_bridge", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("batch", "backfill", "stream"):
        s = sub.add_parser(name)
        s.add_argument("--insurers", required=True, help="insurer lookup CSV (file or folder)")
        s.add_argument("--branches", required=True, help="branch lookup CSV (file or folder)")
        s.add_argument("--dead-letters", required=True, help="folder for dead letters; must not exist for batch runs")
        s.add_argument("--url", required=True, help="document service URL (http or https; any other scheme records the POSTs in that folder)")
        s.add_argument("--attempts", type=int, default=5, help="POST attempts per document")
        s.add_argument("--senders", type=int, default=None,
                       help="number of concurrent senders (default: one for each partition of the input)")
        s.add_argument("--join", default="auto", choices=["auto", "broadcast", "shuffle", "salted"])
        if name != "stream":
            s.add_argument("--stage", default="checkpoint", choices=["checkpoint", "persist", "recompute"],
                           help="how the chained envelopes are shared by the two outputs")
        if name == "batch":
            s.add_argument("--extracts", required=True, help="legacy CSV extract file or folder")
            s.add_argument("--single-line", action="store_true",
                           help="no quoted value spans lines, so large extract files can be read by many tasks")
        else:
            s.add_argument("--log", required=name == "backfill", help="scored log as Parquet (key, member, score)")
            s.add_argument("--keys", default=None, help="key glob; * is any run of characters")
            s.add_argument("--start", type=float, default=None, help="lowest score to read")
        if name == "backfill":
            s.add_argument("--end", type=float, default=None, help="highest score to read")
        if name == "stream":
            s.add_argument("--checkpoints", required=True, help="folder for the two outputs' checkpoints")
            s.add_argument("--client", default=None, metavar="MODULE:FUNCTION",
                           help="read live sorted sets through the client that this function returns, instead of --log")
            s.add_argument("--client-option", action="append", default=[], metavar="NAME=VALUE",
                           help="an option for that function, such as a host name; can be repeated")
            s.add_argument("--members-per-batch", type=int, default=None,
                           help="cut a backlog of the --log into batches of about this many members")
            s.add_argument("--once", action="store_true", help="end when everything that is there has been processed")
            s.add_argument("--closed", action="store_true",
                           help="read the previous end's score again in each range: finds late ties, repeats the others")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and bool(args.log) == bool(args.client):
        parser.error("stream reads either --log or --client")
    spark = SparkSession.builder.appName(f"record-bridge-{args.command}").getOrCreate()
    delivery = Delivery(args.url, DeliveryPolicy(max_attempts=args.attempts), partitions=args.senders)
    insurers = load_insurers_csv(spark, args.insurers)
    branches = load_branches_csv(spark, args.branches)
    if args.command == "batch":
        out = batch_translation_job(
            spark, extract_path=args.extracts, insurers_path=args.insurers, branches_path=args.branches,
            dead_letter_path=args.dead_letters, delivery=delivery, join_strategy=args.join, stage=args.stage,
            multi_line=not args.single_line,
        )
    elif args.command == "backfill":
        scope = {}
        if args.keys is not None or args.start is not None or args.end is not None:
            scope = {"key_pattern": args.keys or "*", "start": args.start if args.start is not None else float("-inf"),
                     "end": args.end if args.end is not None else float("inf")}
        out = log_translation_job(
            spark.read.parquet(args.log), insurers, branches, dead_letter_path=args.dead_letters,
            delivery=delivery, join_strategy=args.join, stage=args.stage, **scope,
        )
    else:
        scope = {"schema": LEGACY_RECORD, "key_pattern": args.keys or "*", "start_score": args.start or 0.0,
                 "ranges": "closed" if args.closed else "half_open"}
        if args.client:
            options = dict(option.split("=", 1) for option in args.client_option)
            records = read_sorted_sets(spark, _client_factory(args.client), **scope, **options)
        else:
            records = read_scored_log(spark, args.log, f"{args.checkpoints}/positions", members_per_batch=args.members_per_batch, **scope)
        group = start_stream_translation(
            records.map(init_envelope),
            [insurance_resolver(insurers, strategy=args.join), branch_decoder(branches, strategy=args.join)],
            dead_letter_path=args.dead_letters,
            dead_letter_checkpoint=f"{args.checkpoints}/dead-letters",
            documents_checkpoint=f"{args.checkpoints}/documents",
            delivery=delivery,
        )
        if args.once:
            try:
                group.process_available()
            finally:
                group.stop()
        else:
            group.await_termination()
        out = {"stopped": True}
    print(json.dumps(out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
