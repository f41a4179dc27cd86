"""Parquet tables with atomic full and per-partition overwrites.

Each partition has two folders, slots `a` and `b`. Spark overwrites the inactive slot, then a
manifest in `_published` commits the write by listing the active folders. An interrupted write
therefore leaves either the old or the new version, a job can read the table it is overwriting,
and data is written only once. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from posixpath import basename

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import StructType

from coursemart.sources.files import Location

logger = logging.getLogger(__name__)

RANGE_BYTES = 64 * 2**20

_SINGLE_PARTITION = "all"
_MIN_KEY = -(2**63)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    slots: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1


class Table:
    """A versioned Parquet table. `partition` values may only contain letters, digits and dashes."""

    def __init__(
        self, spark: SparkSession, path: str, partition: Column | None = None
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._partition = partition

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._edition().number > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed and must be skipped on replay."""
        latest_batch_id = self._edition().batch_id
        if latest_batch_id > batch_id:
            raise RuntimeError(
                f"{self._root.uri} is ahead of its stream; was the checkpoint lost?"
            )
        return latest_batch_id == batch_id

    def partitions(self) -> list[str]:
        """Return the labels of the stored partitions."""
        return sorted(self._edition().slots)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in `df`."""
        if self._partition is None:
            return [_SINGLE_PARTITION]
        return sorted(df.agg(collect_set(self._label())).first()[0])

    def folders(self) -> list[str]:
        """Return the active data folders, for tools that read Parquet directly."""
        return [
            self._folder(label, slot)
            for label, slot in sorted(self._edition().slots.items())
        ]

    def retired_folders(self) -> list[str]:
        """Return the folders that the current version no longer references, for cleanup."""
        active_names = {basename(folder) for folder in self.folders()}
        all_folders = self._root.matches("data/part=*")
        return [
            folder for folder in all_folders if basename(folder) not in active_names
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        version = self._edition()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self._root.uri}")
        labels = version.slots.keys() & (
            version.slots if partitions is None else partitions
        )
        folders = [
            self._folder(label, version.slots[label]) for label in sorted(labels)
        ]
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*folders)

    def replace(
        self,
        df: DataFrame,
        *,
        partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the entire table, including its schema.

        If `partitions` is given, overwrite only those partitions and any that `df` has rows for,
        leaving the rest untouched. `batch_id` is committed atomically with the data.
        """
        previous = self._edition()
        retained_labels = (
            set() if partitions is None else previous.slots.keys() - set(partitions)
        )
        slots = {
            label: previous.slots[label] for label in retained_labels
        } | self._write(df, previous)
        new_version = _TableVersion(
            number=previous.number + 1,
            schema=df.schema.jsonValue(),
            slots=slots,
            batch_id=previous.batch_id if batch_id is None else batch_id,
        )
        manifest = self._root / f"_published/{new_version.number:012d}.json"
        manifest.create_text(json.dumps(asdict(new_version)))
        logger.info("published load %d of %s", new_version.number, self._root.uri)

    def _write(self, df: DataFrame, previous: _TableVersion) -> dict[str, str]:
        """Write each partition to its inactive slot and return the written slots by label."""
        slot_a_labels = {label for label, slot in previous.slots.items() if slot == "a"}

        def get_inactive_slot(label: str) -> str:
            return "b" if label in slot_a_labels else "a"

        if self._partition is None:
            df.write.mode("overwrite").parquet(
                self._folder(_SINGLE_PARTITION, get_inactive_slot(_SINGLE_PARTITION))
            )
            return {_SINGLE_PARTITION: get_inactive_slot(_SINGLE_PARTITION)}

        observation = Observation()
        labels_sql = ", ".join(f"'{label}'" for label in ["", *sorted(slot_a_labels)])
        slot = expr(f"if(part IN ({labels_sql}), 'b', 'a')")
        (
            df.withColumn("part", self._label())
            .hint("rebalance", "part")
            .observe(observation, collect_set("part").alias("labels"))
            .withColumn("part", concat_ws(".", "part", slot))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part")
            .parquet((self._root / "data").uri)
        )
        return {label: get_inactive_slot(label) for label in observation.get["labels"]}

    def _label(self) -> Column:
        return coalesce(self._partition.cast("string"), lit("none"))

    def _folder(self, label: str, slot: str) -> str:
        return (self._root / f"data/part={label}.{slot}").uri

    def _edition(self) -> _TableVersion:
        manifest = (self._root / "_published").last_match("*.json")
        return (
            _TableVersion(**json.loads(manifest.read_text()))
            if manifest
            else _TableVersion()
        )


class RangePartitionedTable(Table):
    """A table range-partitioned on an integer key, with each partition labelled by its lower bound.

    A partition is split once it reaches twice `range_bytes`. The partition count therefore grows
    with the table, and updating one row rewrites roughly that much data regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, range_bytes: int = RANGE_BYTES
    ) -> None:
        super().__init__(spark, path, col(key))
        self._range_bytes = range_bytes

    def replace(
        self,
        df: DataFrame,
        *,
        partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Run `Table.replace`, then split any oversized partitions it wrote."""
        previous_slots = self._edition().slots
        super().replace(df, partitions=partitions, batch_id=batch_id)
        sizes = {
            label: sum(
                Location(self._spark, self._folder(label, slot)).sizes("*.parquet")
            )
            for label, slot in self._edition().slots.items() - previous_slots.items()
        }
        oversized = {
            label: size
            for label, size in sizes.items()
            if size >= 2 * self._range_bytes
        }
        if oversized:
            self._split(list(oversized), sum(oversized.values()) // self._range_bytes)

    def _split(self, labels: list[str], num_ranges: int) -> None:
        df = self.read(labels)
        fractions = _array_literal(
            [i / num_ranges for i in range(1, num_ranges)], "double"
        )
        quantiles = percentile_approx(
            self._partition, fractions, max(10 * num_ranges, 10_000)
        )
        split_points = set(df.agg(quantiles).first()[0] or ()) - self._bounds()
        if split_points:
            partition_expr = _range_lower_bound(
                self._partition, self._bounds() | split_points
            )
            Table(self._spark, self._root.uri, partition_expr).replace(
                df, partitions=labels
            )

    def _bounds(self) -> set[int]:
        return {_MIN_KEY, *map(int, self.partitions())}

    def _label(self) -> Column:
        return _range_lower_bound(self._partition, self._bounds()).cast("string")


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _range_lower_bound(key: Column, bounds: set[int]) -> Column:
    """Binary search for the largest bound <= `key`. Null keys map to the smallest bound."""
    sorted_bounds = _array_literal(sorted(bounds), "long")
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(sorted_bounds, index + step) <= key, index + step).otherwise(
            index
        )

    return get(sorted_bounds, aggregate(steps, lit(0), advance_index))
