"""Full reloads that replace a table's rows while preserving its definition."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.columns import lowercase_columns
from lendlake.plans import ledger, servicing
from lendlake.plans.contracts import parse_changes
from lendlake.rules import LedgerRules
from lendlake.session import checkpoint, checkpoint_as_table
from lendlake.sources.database import DatabaseTable
from lendlake.sources.documents import read_document_lines
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.parquet import ParquetTable
from lendlake.sources.upstream import Location, Upstream

log = logging.getLogger(__name__)

# Accounts with these launch types are not part of the portfolio.
EXCLUDED_LAUNCH_TYPES = ("X", "U", "V", "T")


def extract(spark: SparkSession, source: Location) -> DataFrame:
    """Read a source table in parallel splits or ranges and lowercase its column names.

    Database reads are materialized eagerly so that all downstream steps see the same rows.
    """
    if isinstance(source, DatabaseTable):
        return checkpoint_as_table(source.read())
    return lowercase_columns(spark.read.parquet(source))


def reload_table(rows: DataFrame, target: Location) -> DataFrame:
    """Overwrite ``target`` with ``rows``, matching columns by name, and return the reloaded data.

    If computing ``rows`` fails, the target is left unchanged.
    """
    table = (
        target
        if isinstance(target, DatabaseTable)
        else ParquetTable.for_rows(rows, target)
    )
    table.reload(rows)
    return table.read()


def reload_contracts(
    spark: SparkSession, source: Location, target: Location
) -> DataFrame:
    """Reload the full contract table from its source system."""
    return reload_table(extract(spark, source), target)


def filter_portfolio_accounts(
    accounts_df: DataFrame, excluded_types: Collection[str] = EXCLUDED_LAUNCH_TYPES
) -> DataFrame:
    """Return accounts whose launch type is neither null nor excluded."""
    launch_type = F.col("launch_type")
    return accounts_df.filter(
        launch_type.isNotNull() & ~launch_type.isin(list(excluded_types))
    )


def reload_accounts(
    spark: SparkSession,
    source: Location,
    target: Location,
    excluded_types: Collection[str] = EXCLUDED_LAUNCH_TYPES,
) -> DataFrame:
    """Reload the account table from its source system, filtering out excluded launch types."""
    return reload_table(
        filter_portfolio_accounts(extract(spark, source), excluded_types), target
    )


def reload_stage(rows: DataFrame, stage: KeyedTable) -> None:
    """Load a full snapshot into the contract staging table, which the change feed then updates."""
    stage.reload(rows.withColumn("msg_offset", F.lit(None).cast("long")))


def reload_item_fact(
    source: Upstream, target: Location, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """Rebuild the item fact table from the ledger."""
    table_names = ("loan_accounts", "loan_collateral", "loan_txns", "txn_codes")
    return reload_table(ledger.item_fact(*source.read_all(*table_names), rules), target)


def reload_cash_fact(
    source: Upstream, target: Location, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """Rebuild the cash fact table from the ledger."""
    table_names = (
        "loan_accounts",
        "loan_txns",
        "txn_codes",
        "gl_postings",
        "payment_batches",
    )
    return reload_table(ledger.cash_fact(*source.read_all(*table_names), rules), target)


def reload_returns_fact(
    source: Upstream, target: Location, rules: LedgerRules = LedgerRules()
) -> DataFrame:
    """Rebuild the returns fact table from the ledger."""
    table_names = ("loan_txns", "loan_collateral", "loan_accounts", "contract_master")
    return reload_table(
        servicing.returns_fact(*source.read_all(*table_names), rules), target
    )


def reload_settlement_fact(
    source: Upstream,
    target: Location,
    as_of_date: date,
    rules: LedgerRules = LedgerRules(),
) -> DataFrame:
    """Rebuild the settlement fact table from instalments and payments up to ``as_of_date``."""
    table_names = ("instalment_schedule", "loan_txns", "loan_accounts", "txn_codes")
    return reload_table(
        servicing.settlement_fact(*source.read_all(*table_names), as_of_date, rules),
        target,
    )


@dataclass(frozen=True)
class DocumentCounts:
    """Counts of loaded and rejected documents for a single load."""

    loaded: int
    rejected: int


def load_documents(
    input_dir: str, target: ParquetTable, rejects_table: ParquetTable
) -> DocumentCounts:
    """Load JSON contract documents, quarantining invalid ones along with their raw text."""
    parsed_df = checkpoint(parse_changes(read_document_lines(target.spark, input_dir)))
    target.reload(parsed_df.filter(F.col("error").isNull()))
    rejects_table.reload(parsed_df.filter(F.col("error").isNotNull()))
    counts = DocumentCounts(target.read().count(), rejects_table.read().count())
    log.info("loaded %d documents and rejected %d", counts.loaded, counts.rejected)
    return counts
