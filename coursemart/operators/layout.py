"""Derive a mart's schema from its column naming conventions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coursemart.functions.epochs import utc_time


class LayoutError(ValueError):
    """Raised when a column is named like a timestamp but has a different data type."""


@dataclass(frozen=True)
class Layout:
    """Type rules: names matching `time_words` are timestamps, `measures` bigint, others string."""

    time_words: tuple[str, ...] = ("time",)
    not_times: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()

    def is_time(self, column: str) -> bool:
        """Return whether the mart stores this column as a timestamp."""
        return column not in self.not_times and any(
            word in column for word in self.time_words
        )

    def type_of(self, column: str) -> str:
        """Return the column's Spark SQL type in the mart."""
        if self.is_time(column):
            return "timestamp_ntz"
        return "bigint" if column in self.measures else "string"

    def apply(self, df: DataFrame) -> DataFrame:
        """Cast each column to its mart type. Timestamp columns must already be `timestamp_ntz`."""
        invalid = [
            column
            for column, dtype in df.dtypes
            if self.is_time(column) and dtype != "timestamp_ntz"
        ]
        if invalid:
            raise LayoutError(
                f"named like a timestamp, but not known as one: {', '.join(invalid)}"
            )
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {self.type_of(column)}) AS `{column}`"
                for column in df.columns
            )
        )


def with_utc_times(
    df: DataFrame, columns: Iterable[str], *, zero_as_null: bool = False
) -> DataFrame:
    """Convert epoch-second columns to UTC timestamps, preserving column names and order."""
    return df.withColumns(
        {name: utc_time(name, zero_as_null=zero_as_null) for name in columns}
    )
