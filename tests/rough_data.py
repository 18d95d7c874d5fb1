"""Helpers for writing dirty and empty copies of a sample dataset. All injected values are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: the non-nullable columns, and the skewed columns where a third of the rows get a hot key.
_TABLES = {
    "tape_daily": (["as_of_date", "orderid"], ["contracthostid", "accountid"]),
    "preload_imports": (["received_at"], ["orderid", "imp_date"]),
    "contract_master": (["orderid", "contractid"], ["accountid", "contracthostid"]),
    "contract_stage": (["orderid", "loaded_at"], ["contractid"]),
    "contract_feed": (["msg_offset", "arrived_at"], ["msg_key", "payload"]),
    "contract_activity": (["orderid", "activity_type"], ["orderid"]),
    "loan_accounts": (["acctrefno"], ["accountid", "loan_number"]),
    "loan_collateral": (["collateral_id", "acctrefno"], ["userdef04"]),
    "loan_txns": (
        ["transrefno", "acctrefno", "transaction_code"],
        ["acctrefno", "batch_no"],
    ),
    "gl_postings": (["transrefno"], ["transrefno"]),
    "payment_batches": (["batch_no"], []),
    "instalment_schedule": (["instalment_id", "orderid"], ["orderid"]),
    "eligible_employees": (["employee_id"], ["contracthostid"]),
}
_TABLES_WITH_UNIQUE_KEYS = {
    "contract_master",
    "contract_stage",
    "loan_accounts",
    "loan_txns",
    "payment_batches",
    "instalment_schedule",
    "eligible_employees",
}

# Rows that share these key columns are always exact duplicates.
_DUPLICATE_KEY_COLUMNS = {
    "contract_feed": ["msg_offset"],
    "loan_collateral": ["collateral_id", "acctrefno"],
}

_EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'a,"b"',
    "two\nlines",
    "NULL",
    "ß",
    "～",
    "\U0001f600",
]


def write_dirty_copy(source: str, target: Path, seed: int = 0) -> str:
    """Copy ``source``, injecting nulls, edge-case strings, hot keys and large groups of duplicates."""
    for file in Path(source).glob("*.parquet"):
        table = pq.read_table(file)
        if file.stem in _TABLES:
            table = _inject_dirty_data(
                file.stem, table, random.Random(f"{seed} {file.stem}")
            )
        pq.write_table(table, target / file.name)
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Copy the table schemas of ``source`` without any rows."""
    for file in Path(source).glob("*.parquet"):
        pq.write_table(pq.read_schema(file).empty_table(), target / file.name)
    return str(target)


def _inject_dirty_data(
    table_name: str, table: pa.Table, rng: random.Random
) -> pa.Table:
    required_columns, skewed_columns = _TABLES[table_name]
    rows = table.to_pylist()
    hot_key_row = dict(rng.choice(rows))
    nullable_fields = [
        field for field in table.schema if field.name not in required_columns
    ]
    for row in rows:
        for field in nullable_fields:
            random_value = rng.random()
            if random_value < 0.08:
                row[field.name] = None
            elif random_value < 0.12 and pa.types.is_string(field.type):
                row[field.name] = rng.choice(_EDGE_CASE_STRINGS)
        row.update(
            {
                column: hot_key_row[column]
                for column in skewed_columns
                if rng.random() < 1 / 3
            }
        )

    if table_name in _DUPLICATE_KEY_COLUMNS:
        first_by_key = {}
        rows = [
            first_by_key.setdefault(
                tuple(map(row.get, _DUPLICATE_KEY_COLUMNS[table_name])), row
            )
            for row in rows
        ]
    if table_name not in _TABLES_WITH_UNIQUE_KEYS:
        rows += [rng.choice(rows)] * (len(rows) // 2)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)
