"""JDBC reads and writes for relational databases. The caller supplies all connection details."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lendlake.operators.columns import lowercase_columns
from lendlake.session import checkpoint_as_table


@dataclass(frozen=True)
class JdbcPartitioning:
    """Splits a JDBC read into ``count`` parallel range partitions on ``column``.

    The bounds only set the partition stride. Rows with out-of-range or null values are still read.
    An omitted bound is inferred from the data.
    """

    column: str
    lower: int | date | datetime | None = None
    upper: int | date | datetime | None = None
    count: int = 50

    @classmethod
    def from_json(cls, config: Mapping[str, str | int]) -> JdbcPartitioning:
        """Build the partitioning from a JSON config, parsing ISO date and timestamp bounds."""
        parsed_bounds = {
            name: (date if len(bound) <= len("YYYY-MM-DD") else datetime).fromisoformat(
                bound
            )
            for name in ("lower", "upper")
            if isinstance(bound := config.get(name), str)
        }
        return cls(**{**config, **parsed_bounds})

    def conditions(self) -> list[str]:
        """Return one SQL predicate per partition; every row matches exactly one.

        Spark's ``partitionColumn`` does the same, but does not support ``TIMESTAMP_NTZ``.
        """
        span = self.upper - self.lower
        splits = sorted(
            {self.lower + span * step // self.count for step in range(1, self.count)}
        )
        if not splits:
            return ["1 = 1"]
        boundaries = [_to_sql_literal(split) for split in splits]
        column = self.column
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]


def _to_sql_literal(value: int | date | datetime) -> str:
    """Format a SQL literal, using dialect-independent JDBC escapes for dates and timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)


# Standard partitioning for the contract and account tables.
CREATION_DATE_PARTITIONING = JdbcPartitioning(
    "creationdate", datetime(2005, 1, 1), datetime(2026, 1, 1), 50
)


@dataclass(frozen=True)
class Database:
    """A JDBC source and sink. Column names are lowercased on read.

    ``options`` holds Spark's JDBC options (``url``, ``user``, ``password`` and so on) and any
    connection properties. It is excluded from ``repr`` to keep credentials out of logs.
    ``session_setup`` is a SQL statement to run on each connection before reading.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    fetch_size: int = 50_000
    session_setup: str | None = None

    def read_table(
        self, name: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Read a table. Filters and column pruning are pushed down to the database.

        Without ``partitioning``, a single task reads everything, which only suits small tables.
        """
        if partitioning and None in (partitioning.lower, partitioning.upper):
            partitioning = self._with_bounds(name, partitioning)
        properties = {"fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true"}
        if self.session_setup:
            properties["sessionInitStatement"] = self.session_setup
        df = self.spark.read.jdbc(
            self.options["url"],
            name,
            predicates=partitioning.conditions() if partitioning else None,
            properties={**properties, **self.options},
        )
        return lowercase_columns(df)

    def read_query(
        self, sql: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Run a query on the database, in its native SQL dialect, and return the result."""
        return self.read_table(f"({sql}) extracted", partitioning)

    def table(
        self, name: str, partitioning: JdbcPartitioning | None = None
    ) -> DatabaseTable:
        """Return a table handle to use as the source or target of a load."""
        return DatabaseTable(self, name, partitioning)

    def _with_bounds(
        self, name: str, partitioning: JdbcPartitioning
    ) -> JdbcPartitioning | None:
        column = partitioning.column
        bounds_df = self.read_query(
            f"SELECT min({column}) AS lo, max({column}) AS hi FROM {name}"
        )
        bounds = dict(zip(("lower", "upper"), bounds_df.first(), strict=True))
        missing = {k: v for k, v in bounds.items() if getattr(partitioning, k) is None}
        return None if None in missing.values() else replace(partitioning, **missing)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that loads can use in place of a Parquet table."""

    database: Database
    name: str
    ranges: JdbcPartitioning | None = None

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.database.read_table(self.name, self.ranges)

    def read_day(self, column: str, day: date) -> DataFrame:
        """Read rows where ``column`` equals ``day``, inferring missing bounds from those rows."""
        sql = f"SELECT * FROM {self.name} WHERE {column} = {_to_sql_literal(day)}"
        return self.database.read_query(sql, self.ranges)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if needed."""
        self._writer(df).mode("append").save()

    def overwrite(self, df: DataFrame) -> None:
        """Truncate and load the table, preserving its column types, indexes and grants."""
        self._writer(df).option("truncate", True).mode("overwrite").save()

    def reload(self, df: DataFrame) -> None:
        """Like :meth:`overwrite`, but materialize ``df`` before truncating the table."""
        self.overwrite(checkpoint_as_table(df))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            **self.database.options, dbtable=self.name
        )
