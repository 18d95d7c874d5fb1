"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Exits with 0 on success and 3 when a data quality check fails. All commands are safe to retry.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from lendlake.commands import COMMANDS, Run
from lendlake.jobs.errors import CheckFailed
from lendlake.rules import CreditRules
from lendlake.session import build_session
from lendlake.sources.upstream import Upstream
from lendlake.warehouse import Warehouse

log = logging.getLogger("lendlake")

# Python already uses exit code 1 for unhandled exceptions and 2 for usage errors.
CHECK_FAILED = 3


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with global options and one subparser per command."""
    parser = argparse.ArgumentParser(prog="lendlake", description=__doc__)
    add_arg = parser.add_argument
    add_arg("--source", required=True, help="folder of the source tables")
    add_arg(
        "--warehouse", required=True, help="folder of the tables that the jobs keep"
    )
    add_arg(
        "--buckets",
        type=int,
        default=Warehouse.buckets,
        help="buckets of each keyed table",
    )
    add_arg(
        "--now",
        type=datetime.fromisoformat,
        help="the run time in UTC (default: the clock)",
    )
    add_arg(
        "--database",
        type=Path,
        help="JSON file with JDBC details of tables not in --source",
    )
    add_arg(
        "--block-client",
        action="append",
        default=[],
        help="a client that is never eligible",
    )
    add_arg("--delinquency-limit", type=Decimal, default=CreditRules.delinquency_limit)
    add_arg("--default-limit", type=Decimal, default=CreditRules.default_limit)

    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = command.action.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option, arg_spec in command.options.items():
            subparser.add_argument("--" + option.replace("_", "-"), **arg_spec)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    command = COMMANDS[args.command]
    run = _build_run_context(spark or build_session(f"lendlake {args.command}"), args)
    try:
        command.action(
            run, **{option: getattr(args, option) for option in command.options}
        )
    except CheckFailed as exc:
        log.error("%s", exc)
        return CHECK_FAILED
    return 0


def _build_run_context(spark: SparkSession, args: argparse.Namespace) -> Run:
    source = Upstream(spark, args.source)
    if args.database:
        source = Upstream.from_settings(spark, args.source, args.database)

    now = args.now or datetime.now(timezone.utc)
    if now.tzinfo:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    rules = CreditRules(
        delinquency_limit=args.delinquency_limit,
        default_limit=args.default_limit,
        blocked_clients=tuple(args.block_client),
    )
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    return Run(spark, source, warehouse, now, rules)
