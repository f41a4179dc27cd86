"""Shared document utilities: tokenization, document keys, key-based joins and label sampling."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from coursemart.functions.columns import ColumnOrName, as_column
from coursemart.operators.joins import join_totals

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually so that Java's regex engine uses one table lookup instead of several range checks.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Maximum number of 64-bit rows in the bitmap built by `_filter_by_bitmap`.
_BITMAP_ROWS = 1 << 20
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into words, preserving case. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def fold_case(word: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    lowered = lower(word)
    can_use_lower = (lowered == word) | (octet_length(word) == length(word))
    return when(can_use_lower, lowered).otherwise(
        translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def assign_fold(doc_id: ColumnOrName, num_folds: int) -> Column:
    """Assign a validation fold: the CRC-32 of the id cast to string, modulo `num_folds`."""
    return crc32(as_column(doc_id).cast("string").cast("binary")) % num_folds


def document_key() -> Column:
    """Build an (id, text hash) key that distinguishes documents with duplicate or null ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _filter_by_bitmap(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter rows by checking `doc_id` against a fixed-size hash bitmap of the ids in `keys`."""

    def bitmap_position(id_col: str) -> tuple[Column, Column]:
        bit_mask = expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64({id_col}), 58)))"
        )
        return pmod(xxhash64(id_col), lit(_BITMAP_ROWS)), bit_mask

    index_col = f"_{uuid4().hex}"
    bits_col = f"_{uuid4().hex}"
    row_index, bit_mask = bitmap_position("doc.doc_id")
    bitmap = keys.groupBy(row_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    row_index, bit_mask = bitmap_position("doc_id")
    in_bitmap = (row_index == col(index_col)) & (
        bit_mask.bitwiseAND(col(bits_col)) != 0
    )
    return df.join(broadcast(bitmap), in_bitmap, how)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` appears in `keys.doc`, allowing some false positives.

    This does not shuffle `df`, so using it before an exact join avoids shuffling most
    non-matching rows.
    """
    return _filter_by_bitmap(df, keys, "left_semi")


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = f"_{uuid4().hex}"
    join_keys = keys.select(col("doc").alias(key_col))
    return prefilter_by_keys(docs, keys).join(
        join_keys, document_key() == col(key_col), how
    )


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in `keys.doc`, unchanged. Reads `keys` twice."""
    return _join_on_document_key(docs, keys, "left_semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents that `semi_join_documents` excludes. Most are never shuffled."""
    return _filter_by_bitmap(docs, keys, "left_anti").union(
        _join_on_document_key(docs, keys, "left_anti")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, keeping an arbitrary row from each group."""
    key_col = f"_{uuid4().hex}"
    return (
        docs.withColumn(key_col, document_key()).dropDuplicates([key_col]).drop(key_col)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts, each with the mean of every label column.

    Documents are sampled by a hash of their id. Null text is treated as an empty string, and null
    labels are ignored.
    """
    mean_exprs = [avg(col(column).cast("double")).alias(column) for column in columns]
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*mean_exprs)
        .dropna(how="all", subset=list(columns))
    )
    matched = join_totals(
        doc_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), *mean_exprs)
        .groupBy("text")
        .agg(*mean_exprs)
    )
