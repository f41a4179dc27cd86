"""Reading and writing delimited text files with a lossless round trip."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursemart.sources.marts import overwrite_folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str, separator: str = "|") -> None:
    """Overwrite a folder with delimited UTF-8 files, each with a header.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    overwrite_folder(
        df, folder, lambda writer, path: writer.csv(path, sep=separator, **_CSV_OPTIONS)
    )


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType, separator: str = "|"
) -> DataFrame:
    """Read `write_delimited` output, failing if a header or value does not match the schema."""
    # By default Spark also reads quoted empty strings as null. With a random `nullValue` that
    # never occurs in the data, only unquoted empty fields become null.
    return (
        spark.read.schema(schema)
        .options(sep=separator, nullValue=uuid4().hex, **_CSV_OPTIONS)
        .options(multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(folder)
    )
