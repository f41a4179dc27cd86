"""Output storage for jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from coursemart.sources.database import Database, DatabaseTable
from coursemart.sources.ledgers import AppendOnlyTable
from coursemart.sources.marts import Mart
from coursemart.sources.scratch import create_scratch_folder
from coursemart.sources.tables import RANGE_BYTES, RangePartitionedTable, Table

# A folder, a reporting database, or None for a folder that lasts until the application ends.
Target = str | Database | None


class Store:
    """Named output tables under one target. Jobs only write to their own tables' locations."""

    def __init__(self, spark: SparkSession, target: Target = None) -> None:
        self.spark = spark
        self.target = target or create_scratch_folder(spark)

    def folder(self, name: str) -> str:
        """Return the folder path for an output that requires file storage."""
        if isinstance(self.target, Database):
            raise ValueError(f"{name} is kept in files, so the target must be a folder")
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a folder inside the target")
        return f"{self.target}/{name}"

    def table(self, name: str, partition: Column | None = None) -> Table:
        """Return a Parquet table that supports full and per-partition overwrites."""
        return Table(self.spark, self.folder(name), partition)

    def ranged_table(
        self, name: str, key: str, range_bytes: int = RANGE_BYTES
    ) -> RangePartitionedTable:
        """Return a range-partitioned Parquet table whose partitions split as they grow."""
        return RangePartitionedTable(self.spark, self.folder(name), key, range_bytes)

    def ledger(self, name: str, time_col: Column) -> AppendOnlyTable:
        """Return an append-only Parquet table."""
        return AppendOnlyTable(self.spark, self.folder(name), time_col)

    def mart(self, name: str) -> Mart | DatabaseTable:
        """Return a full-refresh table, backed by files or the database."""
        if isinstance(self.target, Database):
            return DatabaseTable(self.spark, self.target, name)
        return Mart(self.spark, self.folder(name))

    def event_mart(
        self, name: str, time_col: Column
    ) -> AppendOnlyTable | DatabaseTable:
        """Return an append-only table, backed by files or the database."""
        if isinstance(self.target, Database):
            return DatabaseTable(self.spark, self.target, name)
        return self.ledger(name, time_col)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart with `df` and read back the result."""
        mart = self.mart(name)
        mart.replace(df)
        return mart.read()
