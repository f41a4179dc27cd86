"""Parse category paths such as '/1/5/9', which list the ids from the root down to the category."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, greatest, lit, split

from coursemart.functions.columns import ColumnOrName


def path_segments(path: ColumnOrName) -> Column:
    """Split a path on '/', keeping empty segments."""
    return split(path, "/")


def piece_count(path: ColumnOrName) -> Column:
    """Return the number of path segments (the depth plus one), or null for a null path."""
    return array_size(path_segments(path))


def ancestor_segments(path: ColumnOrName) -> Column:
    """Return the segments between the leading empty segment and the category itself, root first."""
    return F.slice(path_segments(path), 2, greatest(piece_count(path) - 2, lit(0)))


def ancestor_id(path: ColumnOrName, level: int | Column) -> Column:
    """Return the ancestor id at `level` (1 is the root), or null if missing or not an integer."""
    return get(ancestor_segments(path), level - 1).try_cast("long")
