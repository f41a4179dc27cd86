"""Append-only Parquet tables, such as the event marts.

A table's `data` folder is plain Parquet partitioned by `month`, so any tool can read it with
partition pruning. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from secrets import randbelow

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from coursemart.functions.epochs import truncate_to_month
from coursemart.sources.files import Location
from coursemart.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Spark's partition value for rows with a null timestamp.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ALL_MONTHS, _SOME_MONTHS = "static", "dynamic"
_MAX_CONCURRENT_MONTHS = 8


def _list_month_partitions(folder: Location) -> list[str]:
    return [uri.rpartition("month=")[2] for uri in folder.matches("month=*")]


def _for_each_month(func: Callable[[str], None], months: Iterable[str]) -> None:
    with ThreadPoolExecutor(_MAX_CONCURRENT_MONTHS) as pool:
        list(pool.map(func, months))


def _repartition_evenly(df: DataFrame, files: int) -> DataFrame:
    """Create one evenly sized partition per file. Without a key, `repartition` sorts its input."""
    if files == 1:
        return df.coalesce(1)
    return df.repartition(files, monotonically_increasing_id())


class AppendOnlyTable:
    """An append-only table partitioned by the month of `time_column`."""

    def __init__(self, spark: SparkSession, path: str, time_column: Column) -> None:
        root = Location(spark, path)
        self._spark = spark
        self._month = truncate_to_month(time_column)
        self._data = root / "data"
        self._schema = root / "_schema.json"
        self._rewrite = root / "_rewrite"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._schema.exists()

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given months without listing other partitions."""
        self._finish_rewrite()
        return self._scan(self._data, months)

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the sorted month partitions that the rows of `df` belong to."""
        partition_value = coalesce(self._month.cast("string"), lit(_NULL_PARTITION))
        return sorted(df.agg(collect_set(partition_value)).first()[0])

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each data file, grouped by month."""
        self._finish_rewrite()
        months = _list_month_partitions(self._data)
        return {month: self._data.sizes(f"month={month}/*.parquet") for month in months}

    def abandoned_folders(self) -> list[str]:
        """List staging folders orphaned by killed loads. Readers skip them, but they hold data."""
        self._finish_rewrite()
        staging_glob = "{.spark-staging-*,_temporary}"
        return self._data.matches(staging_glob) + self._data.matches(
            f"month=*/{staging_glob}"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, creating the table if it is missing."""
        if not self.exists():
            self._data.create_folder()
            self._schema.create_text(df.schema.json())
        elif self.read(months=[]).dtypes != df.dtypes:
            raise ValueError(f"{self._data.uri} holds other columns than {df.dtypes}")
        # Use a random attempt id so the commit does not also publish files left by a killed load.
        (
            df.withColumn("month", self._month)
            .write.mode("append")
            .option("mapreduce.job.application.attempt.id", randbelow(2**31))
            .partitionBy("month")
            .parquet(self._data.uri)
        )
        logger.info("appended to %s", self._data.uri)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, including orphaned folders. `df` may be derived from it."""
        self._overwrite(df, _ALL_MONTHS)

    def replace_months(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        files: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the month partitions present in `df`, physically deleting their old data.

        `validate` is called on the staged rows before anything is replaced, and may raise to
        abort. `files` sets the file count per month and requires a `month` column in `df`.
        """
        self._overwrite(df, _SOME_MONTHS, validate, files)

    def _overwrite(
        self,
        df: DataFrame,
        overwrite_mode: str,
        validate: Callable[[DataFrame], None] | None = None,
        files: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite via a staging folder, so an interrupted rewrite can resume on next access."""
        self._finish_rewrite()
        if files:
            self._write_months(df, self._rewrite / "rows", files)
        else:
            self._write_all(df, self._rewrite / "rows")
        if validate:
            validate(self._scan(self._rewrite / "rows"))
        sequence_number = len(self._rewrite.matches("*.ready")) + 1
        (self._rewrite / f"{sequence_number:012d}.ready").create_text(overwrite_mode)
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        ready_marker = self._rewrite.last_match("*.ready")
        if ready_marker is None:
            return
        done_marker = Location(self._spark, f"{ready_marker.uri}.done")
        staging = self._rewrite / "rows"
        if done_marker.exists():
            return

        def publish_partition(month: str) -> None:
            file_count = len(staging.sizes(f"month={month}/*.parquet"))
            df = self._scan(staging, [month]).coalesce(file_count)
            df.write.mode("overwrite").parquet((self._data / f"month={month}").uri)

        if ready_marker.read_text() == _ALL_MONTHS:
            self._write_all(self._scan(staging), self._data)
        else:
            _for_each_month(publish_partition, _list_month_partitions(staging))
        done_marker.create_text("")
        self._write_all(self._scan(staging, []), staging)

    def _write_all(self, df: DataFrame, folder: Location) -> None:
        with_month = df.withColumn("month", self._month)
        with_month.write.mode("overwrite").partitionBy("month").parquet(folder.uri)

    def _write_months(
        self, df: DataFrame, folder: Location, files: Mapping[str, int]
    ) -> None:
        """Overwrite the folder with a separate write per month, so tasks can stream their rows.

        A partitioned write would sort each task's rows, which are many times larger in memory than
        on disk. Spark would also run a union of single-partition DataFrames as one task.
        """

        def write_partition(month: str) -> None:
            month_df = df.filter(col("month") == month).drop("month")
            _repartition_evenly(month_df, files[month]).write.parquet(
                (folder / f"month={month}").uri
            )

        self._write_all(self._scan(folder, []), folder)
        _for_each_month(write_partition, files)

    def _scan(self, folder: Location, months: Iterable[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._schema.read_text()))
        locations = (
            [folder]
            if months is None
            else [folder / f"month={month}" for month in months]
        )
        existing_uris = [location.uri for location in locations if location.exists()]
        if not existing_uris:
            return create_empty_df(self._spark, schema)
        return (
            self._spark.read.schema(schema).parquet(*existing_uris).select(schema.names)
        )
