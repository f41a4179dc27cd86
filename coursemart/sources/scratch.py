"""Intermediate results written to shared cluster storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from coursemart.sources.files import Location, ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coursemart-"))
    return Location(spark, sc.getCheckpointDir())


def _write(df: DataFrame) -> tuple[DataFrame, ManagedFolder]:
    spark = df.sparkSession
    folder = ManagedFolder(_get_checkpoint_dir(spark), "rows")
    df.write.mode("append").parquet(folder.location.uri)
    return spark.read.schema(df.schema).parquet(folder.location.uri), folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that lasts until the application ends."""
    return ManagedFolder(_get_checkpoint_dir(spark), "scratch").location.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    The files also give the optimizer accurate size statistics, so downstream joins only
    broadcast data that is actually small.
    """
    return _write(rows)[0]


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the staged files when the context exits."""
    staged_df, folder = _write(rows)
    try:
        yield staged_df
    finally:
        folder.remove()


class IterationState:
    """Checkpointed state that an iterative job carries between iterations.

    Only the latest checkpoint is retained, so neither the query plan nor disk usage grows with
    the number of iterations.
    """

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def save(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Checkpoint the next state and return it with a metric observed during the write."""
        observation = Observation()
        state_df, folder = _write(rows.observe(observation, metric.alias("measure")))
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return state_df, observation.get["measure"]
