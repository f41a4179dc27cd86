"""JDBC access to the platform database (source) and the reporting database (target)."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import percentile_approx

from coursemart.sources.scratch import create_scratch_folder, staged

logger = logging.getLogger(__name__)

INSERT_BATCH_ROWS = 1000

_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
_KEY_TYPES = ("int", "bigint", "decimal(20,0)", "timestamp_ntz")

# SQLSTATE for a missing table or schema in PostgreSQL, MySQL and Derby.
_TABLE_NOT_FOUND_SQL_STATES = {"42P01", "42S02", "42X05", "42Y07"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, all supplied by the caller.

    `options` are passed unchanged to Spark's JDBC source and include the credentials. `schema`
    qualifies table names, and `tables` maps logical table or mart names to physical names where
    they differ. `connections` limits the number of concurrent database connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, schema: str | None = None) -> "Database":
        """Create a Derby database for trial runs. It is in-process, so it requires local mode."""
        folder = urlparse(create_scratch_folder(spark))
        if folder.scheme not in ("", "file"):
            raise ValueError(
                "an embedded database needs a local disk; pass a Database instead"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{folder.path}/derby.log"
        )
        return cls(f"jdbc:derby:{folder.path}/database;create=true", schema=schema)

    def qualified(self, table: str) -> str:
        """Return the physical table name, qualified with the schema if one is set."""
        name = self.tables.get(table, table)
        return f"{self.schema}.{name}" if self.schema else name

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        )
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def columns_of(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Return a table's columns and their Spark types, in the order the database reports."""
        return dict(self._read(spark, self.qualified(table)).dtypes)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        key: str | None = None,
        key_table: str | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read its result in parallel.

        `key` is the integer or timestamp partition column, by default the first such column. Pass
        its source table as `key_table` to avoid running the query just to find partition bounds.
        """
        subquery = f"({query}) answer"
        return self._read_split(
            spark, subquery, key, key_table and self.qualified(key_table)
        )

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table, range-partitioned on its first integer or timestamp column.

        The bounds are that column's quantiles, so partitions are balanced even when ids are
        skewed. The first and last ranges are open-ended, so no rows are missed.
        """
        return self._read_split(spark, self.qualified(table))

    def read_row(self, spark: SparkSession, query: str) -> Row:
        """Run a single-row query and return the row."""
        return self._read(spark, f"({query}) answer").first()

    def _read_split(
        self,
        spark: SparkSession,
        relation: str,
        key: str | None = None,
        key_table: str | None = None,
    ) -> DataFrame:
        df = self._read(spark, relation)
        key = key or next(
            (column for column, dtype in df.dtypes if dtype in _KEY_TYPES), None
        )
        if key is None:
            logger.warning(
                "%s has no integer or time column; one task fetches it all", relation
            )
            return df
        bounds = self._quantiles(spark, key_table or relation, key)
        return self._read(
            spark, relation, build_range_predicates(self.quoted(key), bounds)
        )

    def _quantiles(self, spark: SparkSession, relation: str, key: str) -> list:
        """Compute balanced partition bounds. Only the key column is read, in equal-width ranges."""
        column = self.quoted(key)
        min_max_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {relation}"
        )
        low, high = self.read_row(spark, min_max_query)
        if low == high:
            return []
        indices = range(self.connections)
        uniform_bounds = sorted(
            {low + (high - low) * i // self.connections for i in indices}
        )
        keys = self._read(
            spark, relation, build_range_predicates(column, uniform_bounds[1:])
        )
        percentiles = [i / self.connections for i in indices]
        return sorted(
            set(keys.agg(percentile_approx(keys[key], percentiles)).first()[0])
        )[1:]

    def _read(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        # Disable predicate pushdown for Derby: Spark stores text as CLOB, which it cannot compare.
        pushdown_options = {
            "pushDownPredicate": str(not self.url.startswith("jdbc:derby:"))
        }
        properties = _READ_OPTIONS | pushdown_options | dict(self.options)
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )


def build_range_predicates(
    column: str, bounds: list[int] | list[datetime]
) -> list[str] | None:
    """Build disjoint predicates covering all rows, including nulls; None if there are no bounds."""
    if not bounds:
        return None
    literals = [
        f"'{bound}'" if isinstance(bound, datetime) else bound for bound in bounds
    ]
    inner = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"({column} < {literals[0]} OR {column} IS NULL)",
        *inner,
        f"{column} >= {literals[-1]}",
    ]


@dataclass(frozen=True)
class DatabaseTable:
    """A mart stored in a reporting database, used in place of a `Mart` or an `AppendOnlyTable`."""

    spark: SparkSession
    database: Database
    name: str

    def exists(self) -> bool:
        """Return whether the table exists. Other errors, such as a failed login, are re-raised."""
        try:
            self.database.columns_of(self.spark, self.name)
        except (Py4JJavaError, CapturedException) as error:
            if _get_sql_state(error) in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """Read the table, pushing filters and projections down to the database."""
        return self.database.read_table(self.spark, self.name)

    def replace(self, df: DataFrame) -> None:
        """Drop, recreate and load the table.

        Spark drops the table before computing the new rows, so they are staged to files first.
        A source failure then leaves the existing table intact.
        """
        with staged(df) as staged_df:
            self._insert(staged_df, "overwrite", already_stored=0)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it is missing. `df` may be derived from this table."""
        with staged(df) as staged_df:
            self._insert(staged_df, "append", self._row_count() if self.exists() else 0)

    def _insert(self, df: DataFrame, mode: str, already_stored: int) -> None:
        database = self.database
        options = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(database.connections),
        }
        table = database.qualified(self.name)
        df.write.jdbc(database.url, table, mode, options | dict(database.options))
        # Each task is one transaction, but a task retried after its commit inserts duplicates.
        expected = already_stored + df.count()
        actual = self._row_count()
        if actual != expected:
            raise RuntimeError(
                f"{table} holds {actual} rows after the load instead of {expected}"
            )
        logger.info("%s holds %d rows", table, actual)

    def _row_count(self) -> int:
        query = (
            f"SELECT COUNT(*) AS stored_rows FROM {self.database.qualified(self.name)}"
        )
        return self.database.read_row(self.spark, query)[0]


def _get_sql_state(error: Py4JJavaError | CapturedException) -> str | None:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if "getSQLState" in dir(cause):
            return cause.getSQLState()
        cause = cause.getCause()
    return None
