"""Parquet tables that are overwritten on every load and directly readable by external tools."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from coursemart.sources.files import Location
from coursemart.sources.scratch import staged

logger = logging.getLogger(__name__)


def overwrite_folder(
    df: DataFrame, folder: str, write_fn: Callable[[DataFrameWriter, str], None]
) -> None:
    """Overwrite the contents of a folder with a DataFrame.

    Spark clears the folder before evaluating the DataFrame, so the data is staged first if the
    folder exists. This preserves the old files if the source fails, and lets `df` read from them.
    """
    if not Location(df.sparkSession, folder).exists():
        write_fn(df.write, folder)
        return
    with staged(df) as staged_df:
        write_fn(staged_df.write.mode("overwrite"), folder)


class Mart:
    """A full-refresh table whose `data` folder contains only the latest load.

    Concurrent writers are not supported. If a load is interrupted while copying in the new data,
    the table is treated as missing until the load is rerun.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._data = Location(spark, path) / "data"

    def exists(self) -> bool:
        """Return whether the table contains a completed load."""
        return (self._data / "_SUCCESS").exists()

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"no load of {self._data.uri} has finished")
        return self._data.spark.read.parquet(self._data.uri)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table, including its schema."""
        overwrite_folder(df, self._data.uri, DataFrameWriter.parquet)
        logger.info("published %s", self._data.uri)
