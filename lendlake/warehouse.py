"""Warehouse layout: the path, schema and partitioning of each table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, BooleanType, StructType

from lendlake import schemas
from lendlake.rules import VERSION_ORDER
from lendlake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP,
    declare,
    extend,
)
from lendlake.session import make_scratch_path
from lendlake.sources import storage
from lendlake.sources.keyed import KeyedTable, VersionedTable
from lendlake.sources.parquet import ParquetTable
from lendlake.sources.topics import Topic

_CASH_TOTALS_SCHEMA = declare(
    transaction_date=DATE,
    transaction_code=INT,
    txn_count=LONG,
    amount=MONEY,
    late_count=LONG,
)
_SALE_FIELDS = dict(soldto=TEXT, soldamt=DOUBLE, soldpool=TEXT)
_ROUTING_FIELDS = dict(arrival_slot=LONG, arrival_date=DATE, batch_id=LONG)
_ARRIVAL_PARTITION_COLUMNS = ("arrival_date", "batch_id")

_LOW_CARDINALITY_COLUMNS = frozenset({"batch_id", "verdict"})

# Table name -> (schema, partition columns).
_TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "tape_daily": (schemas.TAPE, ("as_of_date",)),
    "tape_backfilled_days": (declare(as_of_date=DATE), ()),
    "tape_monthly": (
        StructType([*declare(tape_month=DATE), *schemas.TAPE]),
        ("tape_month",),
    ),
    "tape_eligibility": (extend(schemas.TAPE, spv_eligible=TEXT), ("as_of_date",)),
    "tape_validated": (
        extend(schemas.TAPE, failed_rules=ArrayType(TEXT), verdict=TEXT),
        ("verdict",),
    ),
    "tape_streamed": (extend(schemas.TAPE, batch_id=LONG), ("as_of_date", "batch_id")),
    "tape_rejects": (extend(schemas.TAPE, batch_id=LONG), ("batch_id",)),
    "preload_stage": (schemas.PRELOADS, ()),
    "preload_imports": (schemas.PRELOADS, ("imp_date",)),
    "preload_loads": (
        extend(schemas.PRELOADS, load_no=INT, staged_count=LONG),
        ("load_no",),
    ),
    "preload_totals": (
        declare(imp_date=DATE, cnt=LONG, preload_amt=MONEY, last_received=TIMESTAMP),
        (),
    ),
    "contract_documents": (schemas.CONTRACT_CHANGE, ()),
    "contract_document_rejects": (declare(payload=TEXT, error=TEXT), ()),
    "contract_polls": (
        extend(schemas.CONTRACTS, cdc_field=TIMESTAMP, poll_no=INT),
        ("poll_no",),
    ),
    "contract_poll_marks": (declare(poll_no=INT, mark=TIMESTAMP), ()),
    "contract_changes": (
        extend(
            schemas.CONTRACT_CHANGE,
            msg_offset=LONG,
            arrived_at=TIMESTAMP,
            **_ROUTING_FIELDS,
        ),
        _ARRIVAL_PARTITION_COLUMNS,
    ),
    "contract_change_errors": (
        extend(schemas.CONTRACT_FEED, error=TEXT, **_ROUTING_FIELDS),
        _ARRIVAL_PARTITION_COLUMNS,
    ),
    "contract_stage_errors": (
        extend(schemas.CONTRACT_FEED, error=TEXT, batch_id=LONG),
        ("batch_id",),
    ),
    "feed_arrivals": (
        declare(
            window_start=TIMESTAMP,
            msg_offset=LONG,
            msg_key=TEXT,
            deliveries=LONG,
            **_ROUTING_FIELDS,
        ),
        _ARRIVAL_PARTITION_COLUMNS,
    ),
    "feed_windows": (
        declare(
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            deliveries=LONG,
            messages=LONG,
            key_count=LONG,
            arrival_date=DATE,
        ),
        ("arrival_date",),
    ),
    "client_flags": (
        declare(
            as_of_date=DATE,
            contracthostid=TEXT,
            row_count=LONG,
            spv_total=MONEY,
            spv_eligible=TEXT,
        ),
        ("as_of_date",),
    ),
    "participation": (
        declare(
            contracthostid=TEXT,
            metric_month=DATE,
            eligible_count=LONG,
            participant_count=LONG,
            first_time_buyers=LONG,
            joiners=LONG,
            leavers=LONG,
            participation_rate=DOUBLE,
        ),
        ("metric_month",),
    ),
    "daily_cash": (_CASH_TOTALS_SCHEMA, ()),
    "preload_offsets": (
        declare(
            preload_transrefno=LONG,
            offset_transrefno=LONG,
            acctrefno=LONG,
            preload_amt=schemas.AMOUNT,
            offset_amt=schemas.AMOUNT,
            days_to_offset=INT,
        ),
        (),
    ),
}

# Tables updated by key: table name -> (schema, key columns).
_KEYED_TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "polled_contracts": (
        declare(
            orderid=TEXT,
            soldto=TEXT,
            soldamt=DOUBLE,
            solddate=DATE,
            soldpool=TEXT,
            balance=DOUBLE,
            deliveries=LONG,
            last_poll=INT,
        ),
        ("orderid",),
    ),
    "sale_alerts": (
        declare(orderid=TEXT, msg_offset=LONG, cdc_field=TIMESTAMP, **_SALE_FIELDS),
        ("orderid",),
    ),
    "client_dimension": (
        declare(
            contracthostid=TEXT,
            valid_from=DATE,
            account_name=TEXT,
            client_grade=TEXT,
            industry=TEXT,
            valid_to=DATE,
            is_current=BooleanType(),
            last_seen=DATE,
        ),
        ("contracthostid",),
    ),
    "daily_cash_by_posting_day": (
        extend(_CASH_TOTALS_SCHEMA, gl_date=DATE),
        ("gl_date", "transaction_date", "transaction_code"),
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root directory, each stored as ``<name>.parquet`` as in a source directory.

    ``buckets`` is the bucket count for keyed tables; aim for a few hundred megabytes per bucket.
    """

    spark: SparkSession
    root: str
    buckets: int = 256

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for a trial run of a job."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            spark.sparkContext.defaultParallelism,
        )

    def path(self, name: str) -> str:
        """Return the storage path of table ``name``."""
        return storage.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> ParquetTable:
        """Return a table that is written in full or by partition."""
        schema, partition_by = _TABLES[name]
        should_repartition = not _LOW_CARDINALITY_COLUMNS.issuperset(partition_by)
        return ParquetTable(
            self.spark, self.path(name), schema, partition_by, should_repartition
        )

    def tape_backup(self, name: str = "tape_backup") -> ParquetTable:
        """Return the backup table, which holds one pre-repair version per tape day."""
        return ParquetTable(
            self.spark, self.folder("backups", name), *_TABLES["tape_daily"]
        )

    def keyed(self, name: str) -> KeyedTable:
        """Return a table that is updated by key."""
        return KeyedTable(
            self.spark, self.path(name), *_KEYED_TABLES[name], self.buckets
        )

    def stage(self) -> VersionedTable:
        """Return the contract staging table."""
        path = self.path("contract_stage")
        schema = schemas.VERSIONED_STAGE
        return VersionedTable(
            self.spark, path, schema, ("orderid",), self.buckets, VERSION_ORDER
        )

    def topic(self, name: str) -> Topic:
        """Return the message topic ``name``."""
        return Topic(self.spark, self.folder("topics"), name)

    def folder(self, *parts: str) -> str:
        """Return a directory path for non-table data, such as exports and streaming checkpoints."""
        return storage.join(self.root, *parts)
