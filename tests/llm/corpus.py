"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_dataset_path

SCHEMAS = {
    "documents": {"doc_id": "int64", "text": "string", "lang": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "doc start end position term text_hash row words line node root block digest size buckets "
    "score n_tokens n_words token_ids decoded lang_pred held_out p_toxic terms count vector labels"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "?!... 123",
    "one",
    "one",
    "It's  a\n\n test ,isn't it?  We'LL 've  \n",
    "nul\x00byte and \x1c\x1d separators",
    "wide\u3000space, no\u00a0break \u00a0 \u2003 and\u0085next \u2028line ",
    "ÉCOLE École İstanbul ΟΔΟΣ \u212a e\u0301 \u0301 ß ǅ",
    "日本語のテキスト。한국어 👩‍👩‍👧 🙂🙂 \u0558a \U00011de0",
    "<|endoftext|>",
    "a<|endoftext|> b <|endoftext|><|startoftext|>\n<|endof text|> <|ENDOFTEXT|>.",
    "a" * 3001,
    " " * 700 + "x" + "ab" * 300 + "!" * 513,
]


def words(text: str | None) -> list[str]:
    """Tokenize text into words, lowercasing ASCII only (reference implementation)."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case texts, a very long text, a null id, a duplicate id and a duplicate row."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2**40, generate_text(0, 400_000)),
        (None, generate_text(1, 30)),
    ]
    return [
        *rows,
        (-7, generate_text(2, 30)),
        (-7, generate_text(3, 20)),
        (99, generate_text(4, 9)),
        (99, generate_text(4, 9)),
    ]


def read_generated_rows(table: str, *columns: str, size: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a generated table as tuples."""
    arrow_table = pq.read_table(
        f"{get_dataset_path(size)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], table: str = "documents"
) -> DataFrame:
    """Create a DataFrame with the schema of `table`. Missing trailing values are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables with `CONFLICTING_COLUMNS` appended. Omitted tables are empty."""
    folder.mkdir(parents=True)
    for name in SCHEMAS:
        arrow_table = _to_arrow_table(name, tables.get(name, ()))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.repeat("extra", len(arrow_table))
            )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _to_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
