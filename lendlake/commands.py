"""CLI command handlers that connect each job to its source and target tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.jobs import (
    extracts,
    merges,
    reloads,
    repairs,
    sale_check,
    tape_loads,
    views,
)
from lendlake.jobs.database_loads import deliver_run
from lendlake.jobs.errors import CheckFailed
from lendlake.plans.derivation import SOURCES, derive_tape_day
from lendlake.plans.eligibility import tape_with_eligibility
from lendlake.plans.portfolio import never_pay_orders
from lendlake.queries.catalogue import all_queries
from lendlake.rules import CreditRules, get_snapshot_day
from lendlake.schemas import SOURCE_TABLES
from lendlake.session import checkpoint_as_table
from lendlake.sources.parquet import ParquetTable
from lendlake.sources.topics import FeedTopic
from lendlake.sources.upstream import Upstream
from lendlake.streaming import contract_feed, preload_feed, tape_feed
from lendlake.streaming.batches import compact_days
from lendlake.streaming.runtime import StreamRun, read_parquet_stream
from lendlake.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """Spark session, source, warehouse, run timestamp and credit rules for a command."""

    spark: SparkSession
    source: Upstream
    warehouse: Warehouse
    now: datetime
    rules: CreditRules = CreditRules()

    @property
    def day(self) -> date:
        """The tape snapshot date for this run."""
        return get_snapshot_day(self.now.date())

    @property
    def history(self) -> ParquetTable:
        """The warehouse's tape history table."""
        return self.warehouse.table("tape_daily")

    def history_since(self, day: date) -> DataFrame:
        """Return tape history rows dated on or after ``day``."""
        return self.history.read().filter(F.col("as_of_date") >= day)

    def tables(self, *table_names: str) -> list[ParquetTable]:
        """Return the named warehouse tables in the given order."""
        return [self.warehouse.table(name) for name in table_names]


@dataclass(frozen=True)
class Command:
    """A handler that takes a :class:`Run`, with ``argparse`` specs for its options."""

    action: Callable[..., None]
    options: Mapping[str, dict]


COMMANDS: dict[str, Command] = {}

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_REQUIRED_DATE_ARG = {**_DATE_ARG, "required": True}
_BACKUP_ARG = {
    "default": "tape_backup",
    "help": "name of the backup table (default: %(default)s)",
}
_REQUIRED_INT_ARG = {"type": int, "required": True}
_STREAM_ARGS = {
    "inbox": {
        "required": True,
        "help": "folder in which the stream's Parquet files land",
    },
    "checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "interval": {
        "help": "such as '1 minute' (default: work off what has arrived, then stop)"
    },
}


def _command(**options: dict) -> Callable:
    def register(action: Callable[..., None]) -> Callable[..., None]:
        COMMANDS[action.__name__.replace("_", "-")] = Command(action, options)
        return action

    return register


def _stream_command(source_table: str, **options: dict) -> Callable:
    """Register a command that starts a streaming query over ``source_table`` rows."""

    def register(start_query: Callable) -> Callable:
        def action(
            run: Run, inbox: str, checkpoint: str, interval: str | None, **kwargs
        ) -> None:
            stream_df = read_parquet_stream(
                run.spark, inbox, SOURCE_TABLES[source_table]
            )
            start_query(
                run, stream_df, StreamRun(checkpoint, interval), **kwargs
            ).awaitTermination()

        action.__name__, action.__doc__ = start_query.__name__, start_query.__doc__
        return _command(**_STREAM_ARGS, **options)(action)

    return register


@_command(
    derive={"action": "store_true", "help": "derive the day instead of copying it"}
)
def daily_load(run: Run, derive: bool) -> None:
    """Load today's preloads and publish yesterday's tape; fail if the history is stale."""
    tape_df = (
        _derive_daily_tape(run)
        if derive
        else run.source.read_day("tape_daily", "as_of_date", run.day)
    )
    tables = run.tables("preload_stage", "preload_imports", "tape_daily")
    preloads = run.source.read_day("preload_imports", "imp_date", run.now.date())
    tape_loads.require_fresh(
        tape_loads.load_daily_tape(run.now, preloads, tape_df, *tables)
    )


def _derive_daily_tape(run: Run) -> DataFrame:
    """Derive the daily tape, taking sale fields from the warehouse staging table if populated."""
    sources = dict(zip(SOURCES, run.source.read_all(*SOURCES), strict=True))
    if not (stage_df := run.warehouse.stage().read()).isEmpty():
        sources["contract_stage"] = stage_df
    attribute_dfs = [
        run.history.read(),
        *run.source.read_all("party_records", "contract_buybacks"),
    ]
    tape_df = checkpoint_as_table(
        derive_tape_day(*sources.values(), run.day, *attribute_dfs)
    )
    tape_loads.require_credit_standing(tape_df)
    return tape_df


@_command(
    target={
        "type": Path,
        "required": True,
        "help": "JSON file laid out as for --database",
    }
)
def database_load(run: Run, target: Path) -> None:
    """Load today's preloads and yesterday's tape into a warehouse database."""
    target_db = Upstream.from_settings(run.spark, run.warehouse.root, target)
    deliver_run(run.source, target_db, run.now.date())


@_command(first_day=_DATE_ARG, last_day=_DATE_ARG)
def backfill(run: Run, first_day: date | None, last_day: date | None) -> None:
    """Backfill the tape for a date range, resuming where a previous backfill stopped."""
    tables = run.tables("tape_daily", "tape_backfilled_days")
    inputs = run.source.read_all("tape_daily", "preload_imports")
    tape_loads.backfill_tape(*inputs, *tables, first_day, last_day)


@_command(since=_DATE_ARG)
def monthly_load(run: Run, since: date | None) -> None:
    """Load each month's closing snapshot (default: current month only)."""
    recent_df = run.history_since((since or run.day).replace(day=1))
    tape_loads.load_monthly_tape(recent_df, run.warehouse.table("tape_monthly"))


@_command(since=_DATE_ARG)
def publish_eligibility(run: Run, since: date | None) -> None:
    """Publish the tape with client eligibility flags for dashboards (default: yesterday only)."""
    flagged_df = tape_with_eligibility(run.history_since(since or run.day), run.rules)
    run.warehouse.table("tape_eligibility").replace_partitions(
        flagged_df, gather=since is not None
    )


@_command(
    schema={
        "default": "default",
        "help": "catalog schema for them (default: %(default)s)",
    }
)
def create_views(run: Run, schema: str) -> None:
    """Create catalog views of the tape with eligibility flags and the contract staging table."""
    views.create_eligibility_view(
        run.history, f"{schema}.tape_with_eligibility", run.rules
    )
    run.warehouse.stage().create_view(f"{schema}.contract_stage")


@_command(day=_DATE_ARG)
def compact(run: Run, day: date | None) -> None:
    """Compact the staging table and one day of other streaming output (default: yesterday).

    The streams must be stopped first.
    """
    run.warehouse.stage().compact()
    table_names = (
        "contract_changes",
        "contract_change_errors",
        "feed_arrivals",
        "tape_streamed",
    )
    for table in run.tables(*table_names):
        compact_days(table, [day or run.day])


@_command(number=_REQUIRED_INT_ARG)
def load_preloads(run: Run, number: int) -> None:
    """Append the source preloads as one numbered batch via the staging table."""
    tables = run.tables("preload_stage", "preload_loads")
    tape_loads.append_via_stage(run.source.read("preload_imports"), *tables, number)


@_command()
def validate_tape(run: Run) -> None:
    """Split the source tape into valid and quarantined rows."""
    tape_df = reloads.extract(run.spark, run.source.location("tape_daily"))
    failures_df = tape_loads.validate_tape(
        tape_df, run.warehouse.table("tape_validated")
    )
    reloads.reload_table(failures_df, run.warehouse.path("tape_failures"))


@_command()
def reload_contracts(run: Run) -> None:
    """Reload the contract table from its source system."""
    table_name = "contract_master"
    reloads.reload_contracts(
        run.spark, run.source.location(table_name), run.warehouse.path(table_name)
    )


@_command()
def reload_accounts(run: Run) -> None:
    """Reload the account table from its source system, filtering out excluded launch types."""
    table_name = "loan_accounts"
    reloads.reload_accounts(
        run.spark, run.source.location(table_name), run.warehouse.path(table_name)
    )


@_command()
def reload_stage(run: Run) -> None:
    """Initialize the warehouse's contract staging table from a full snapshot."""
    reloads.reload_stage(run.source.read("contract_stage"), run.warehouse.stage())


@_command()
def reload_facts(run: Run) -> None:
    """Rebuild the item and cash fact tables from the ledger."""
    reloads.reload_item_fact(run.source, run.warehouse.path("item_fact"))
    reloads.reload_cash_fact(run.source, run.warehouse.path("cash_fact"))


@_command()
def reload_returns(run: Run) -> None:
    """Rebuild the returns fact table, joining returns to items, invoices, orders and clients."""
    reloads.reload_returns_fact(run.source, run.warehouse.path("returns_fact"))


@_command()
def reload_settlements(run: Run) -> None:
    """Rebuild the table of paid and outstanding amounts per instalment as of yesterday."""
    reloads.reload_settlement_fact(
        run.source, run.warehouse.path("settlement_fact"), run.day
    )


@_command(since=_DATE_ARG)
def load_participation(run: Run, since: date | None) -> None:
    """Load monthly participation per client (default: current month only)."""
    employees_df = run.source.read("eligible_employees")
    table = run.warehouse.table("participation")
    merges.load_participation(employees_df, table, since or run.day, run.day)


@_command()
def reload_never_pay(run: Run) -> None:
    """Rebuild the table of never-pay orders."""
    orders_df = never_pay_orders(
        run.history.read(), run.source.read("contract_activity")
    )
    reloads.reload_table(orders_df, run.warehouse.path("never_pay_orders"))


@_command(folder={"required": True, "help": "folder of JSON-lines files"})
def load_documents(run: Run, folder: str) -> None:
    """Load staged JSON contract documents, quarantining invalid ones."""
    reloads.load_documents(
        folder, *run.tables("contract_documents", "contract_document_rejects")
    )


@_command(
    number=_REQUIRED_INT_ARG,
    keys={"help": "folder of an exported work list (default: all contracts)"},
    inbox={
        "help": "the feed folder that the streams read (default: the warehouse's own topic)"
    },
)
def publish_contracts(
    run: Run, number: int, keys: str | None, inbox: str | None
) -> None:
    """Publish contracts as one numbered batch of change messages."""
    inputs = run.source.read_all("contract_master", "contract_activity")
    default_topic = run.warehouse.topic(extracts.CHANGE_TOPIC)
    topic = FeedTopic(run.spark, inbox, run.now) if inbox else default_topic
    if keys:
        order_ids = sale_check.read_mismatched_ids(run.spark, keys)
        extracts.republish_contracts(*inputs, order_ids, topic, number)
    else:
        extracts.publish_changes(*inputs, topic, number)


@_command()
def poll_contracts(run: Run) -> None:
    """Append the contracts that changed since the last poll."""
    tables = run.tables("contract_polls", "contract_poll_marks")
    extracts.poll_changes(run.source.read("contract_master"), *tables, run.now)


@_command(since=_DATE_ARG)
def merge_clients(run: Run, since: date | None) -> None:
    """Merge daily tape snapshots into the client dimension (default: yesterday only)."""
    tape_df = run.history_since(since or run.day)
    merges.merge_client_dimension(tape_df, run.warehouse.keyed("client_dimension"))


@_command(since=_DATE_ARG)
def merge_cash(run: Run, since: date | None) -> None:
    """Merge ledger rows posted on or after a date into daily cash totals (default: all rows)."""
    txns = run.source.read("loan_txns")
    merges.merge_daily_cash(
        txns.filter(F.col("gl_date") >= since) if since else txns,
        run.source.read("txn_codes"),
        run.warehouse.keyed("daily_cash_by_posting_day"),
        run.warehouse.table("daily_cash"),
    )


@_command()
def check_sales(run: Run) -> None:
    """Reconcile yesterday's sale fields against the source and export mismatched order IDs."""
    contracts_df = run.source.read("contract_master")
    result = sale_check.check_sales(
        run.history.read_partition(run.day), contracts_df, run.now.date()
    )
    export_dir = run.warehouse.folder("exports", "mismatches")
    sale_check.export_mismatched_ids(result.mismatches.rows, export_dir)
    if result.mismatches.count:
        raise CheckFailed(
            f"{result.mismatches.count} tape rows differ; see {export_dir}"
        )


@_command(day=_REQUIRED_DATE_ARG, backup=_BACKUP_ARG)
def repair_duplicates(run: Run, day: date, backup: str) -> None:
    """Back up a daily tape partition and deduplicate it to one row per order."""
    repairs.repair_duplicates(run.history, run.warehouse.tape_backup(backup), day)


@_command(
    day=_REQUIRED_DATE_ARG,
    keys={"help": "folder of an exported work list (default: find them)"},
)
def repair_mismatches(run: Run, day: date, keys: str | None) -> None:
    """Update the sale fields of a day's mismatched orders from the system of record."""
    order_ids = sale_check.read_mismatched_ids(run.spark, keys) if keys else None
    repairs.repair_mismatches(
        run.history, run.source.read("contract_master"), day, order_ids
    )


@_command(
    attempt={"type": int, "default": 1, "help": "raise it to repair the same day anew"}
)
def reconcile_and_repair(run: Run, attempt: int) -> None:
    """Find yesterday's mismatches, refresh them in staging, repair the tape and verify it."""
    stage = run.warehouse.stage()
    contracts_df = run.source.read("contract_master")
    plan_dir = run.warehouse.folder("repairs", f"{run.day}-{attempt}")
    repairs.reconcile_and_repair(run.history, stage, contracts_df, run.now, plan_dir)


@_command(day=_REQUIRED_DATE_ARG, backup=_BACKUP_ARG)
def withdraw(run: Run, day: date, backup: str) -> None:
    """Move an invalid daily partition from the tape history to the backup table."""
    repairs.move_day_to_backup(run.history, run.warehouse.tape_backup(backup), day)


@_command(
    name={"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
    output={"help": "Parquet folder for the result (default: print the first rows)"},
)
def query(run: Run, name: str, output: str | None) -> None:
    """Run a predefined query against the source directory."""
    query_fn = all_queries()[name]
    context_args = {"now": run.now, "run_date": run.now.date(), "rules": run.rules}
    accepted_params = (
        context_args.keys() & inspect.signature(query_fn).parameters.keys()
    )
    result_df = query_fn(
        run.spark,
        run.source.folder,
        **{key: context_args[key] for key in accepted_params},
    )
    if output:
        reloads.reload_table(result_df, output)
    else:
        result_df.show(truncate=False)


@_stream_command("contract_feed")
def stream_stage(run: Run, feed: DataFrame, stream: StreamRun) -> StreamingQuery:
    """Upsert the change feed into the contract staging table."""
    errors_table = run.warehouse.table("contract_stage_errors")
    return contract_feed.upsert_stage(feed, run.warehouse.stage(), errors_table, stream)


@_stream_command("contract_feed")
def stream_routing(run: Run, feed: DataFrame, stream: StreamRun) -> StreamingQuery:
    """Split the change feed into typed records and errors."""
    tables = run.tables("contract_changes", "contract_change_errors")
    return contract_feed.route_messages(feed, *tables, stream)


@_stream_command("contract_feed")
def stream_arrivals(run: Run, feed: DataFrame, stream: StreamRun) -> StreamingQuery:
    """Count change feed messages per 15-minute window."""
    return contract_feed.count_arrivals(
        feed, *run.tables("feed_arrivals", "feed_windows"), stream
    )


@_stream_command("contract_feed")
def stream_alerts(run: Run, feed: DataFrame, stream: StreamRun) -> StreamingQuery:
    """Maintain alerts for orders whose latest message does not match yesterday's tape."""
    snapshot_df = run.history.read_partition(run.day)
    alerts_table = run.warehouse.keyed("sale_alerts")
    return contract_feed.alert_on_sale_mismatches(
        feed, snapshot_df, alerts_table, stream
    )


@_stream_command("tape_daily")
def stream_tape(run: Run, tape: DataFrame, stream: StreamRun) -> StreamingQuery:
    """Ingest tape rows, rejecting duplicates by snapshot date and order."""
    return tape_feed.ingest_tape(
        tape, *run.tables("tape_streamed", "tape_rejects"), stream
    )


@_stream_command("tape_daily")
def stream_eligibility(run: Run, tape: DataFrame, stream: StreamRun) -> StreamingQuery:
    """Keep each client's daily eligibility flag up to date."""
    return tape_feed.track_eligibility(
        tape, run.warehouse.table("client_flags"), stream, run.rules
    )


@_stream_command("preload_imports")
def stream_preload_totals(
    run: Run, preloads: DataFrame, stream: StreamRun
) -> StreamingQuery:
    """Keep the preload control totals up to date."""
    totals_table = run.warehouse.table("preload_totals")
    return preload_feed.track_preload_totals(preloads, totals_table, stream)


@_stream_command(
    "loan_txns",
    hot_accounts={
        "type": int,
        "nargs": "*",
        "default": [],
        "help": "to spread; first run only",
    },
)
def stream_offsets(
    run: Run, txns: DataFrame, stream: StreamRun, hot_accounts: list[int]
) -> StreamingQuery:
    """Match preloads with their offsetting transactions."""
    offsets_table = run.warehouse.table("preload_offsets")
    return preload_feed.match_offsets(txns, offsets_table, stream, hot_accounts)
