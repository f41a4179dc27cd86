"""Column expression helpers shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, substring_index, trim, when

ColumnOrName = Column | str

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def positive_id_or_null(value: ColumnOrName) -> Column:
    """Return the id if positive, else null. The platform uses 0 for "no user" and "no course"."""
    value = as_column(value)
    return when(value > 0, value)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide `value` by `divisor`, rounding towards negative infinity."""
    return floor(as_column(value) / divisor)


def numeric_text_to_long(text: ColumnOrName) -> Column:
    """Parse a decimal string such as '5.0' as a 64-bit integer, truncating any fractional part.

    Avoids casting through a float so that large ids keep their precision. Invalid input gives null.
    """
    text = trim(text)
    integer_part = substring_index(text, ".", 1)
    number = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("long")
    )
    return when(text.rlike(_DECIMAL_NUMBER), number)
