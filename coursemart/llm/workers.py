"""Run batch model inference in the executors' Python workers."""

import io
import pickle
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from coursemart.llm.batches import SLICE_BYTES, release_memory, slices
from coursemart.sources.files import Location
from coursemart.sources.scratch import create_scratch_folder

MAX_MODEL_BYTES = 256 << 20

# Takes a slice of a column and returns one sequence of the same length per output field.
BatchModel = Callable[[pa.Array], dict]

_PACKAGE = Path(__file__).parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    zip_file = (
        Location(spark, create_scratch_folder(spark))
        / f"{_PACKAGE.name}-{uuid4().hex}.zip"
    )
    zip_file.create_bytes(buffer.getvalue())
    sc.addPyFile(zip_file.full_uri())
    _SHIPPED_CONTEXTS.add(sc)


def model_column(
    spark: SparkSession,
    model: BatchModel,
    fields: str,
    values: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a model to `values` (default: the `text` column) and return a struct of `fields`.

    The model is broadcast after a size check, and each worker reuses its copy, including any cached
    state, across tasks. Invalid UTF-8 bytes in `text` are replaced with U+FFFD.
    """
    if (size := len(pickle.dumps(model))) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size} bytes is too large to broadcast; fit a smaller one"
        )
    ship_package(spark)
    model_bc = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slices(batch, slice_bytes):
                yield pa.record_batch(model_bc.value(batch[rows])).to_struct_array()
            del batch
            release_memory()
        release_memory()

    # Keeps the optimizer from copying the call into a filter, which would run the model twice.
    model_udf = arrow_udf(apply, fields).asNondeterministic()
    return model_udf(make_valid_utf8("text") if values is None else values)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = f"_{uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
