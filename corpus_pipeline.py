"""Corpus preprocessing: language and quality filters, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the source data directory.
All stages except tokenization only filter rows, preserving any extra columns and null values.
Texts are evaluated without truncation, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from coursemart.llm.byte_bpe import ByteCodec, encode
from coursemart.llm.chunks import vocabulary_file
from coursemart.llm.decontamination import drop_contaminated
from coursemart.llm.jaccard_join import JaccardJoin
from coursemart.llm.language_id import LanguageModel, filter_by_language_score
from coursemart.llm.quality import QualityModel, filter_by_quality_score
from coursemart.sources.platform import Platform
from coursemart.sources.scratch import materialize


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column.

    Drops texts that are null, contain no letters, match no language or tie between languages. A
    null `lang` does not exclude a row. If `lang` is null in every row, there are no training labels
    and only texts without letters are dropped.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a positive vote share of at least 0.5 from their labelled neighbours.

    Texts with no similar labelled document are dropped, which usually includes null and empty
    texts. If no document is labelled, all rows are kept.
    """
    return filter_by_quality_score(
        docs, QualityModel.fit(docs, Platform(spark, sf_dir).table("labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest document id.

    Empty texts are duplicates of each other. Null texts are always kept.
    """
    return JaccardJoin().representatives(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are kept."""
    return drop_contaminated(docs, Platform(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `token_ids`, `n_tokens` and a `lossless` round-trip flag.

    Null text is encoded as an empty string.
    """
    codec = ByteCodec(vocabulary_file("byte_bpe_50k.tiktoken"))
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    encoded = encode(docs, codec, decoded=True)
    return encoded.select(
        "doc_id", "token_ids", "n_tokens", is_lossless.alias("lossless")
    )


STAGES = [
    ("language_id", filter_language),
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = Platform(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
