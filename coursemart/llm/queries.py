"""Jobs that run each operator on a folder of tables and return compact results for comparison.

The folder contains `documents`, `labels`, `benchmark` and `embeddings`, each as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2, size

from coursemart.llm.byte_bpe import ByteCodec, encode
from coursemart.llm.chunks import vocabulary_file
from coursemart.llm.decontamination import find_contamination
from coursemart.llm.documents import assign_fold
from coursemart.llm.jaccard_join import JaccardJoin
from coursemart.llm.language_id import LanguageModel, identify_languages
from coursemart.llm.licenses import scan_licenses
from coursemart.llm.quality import QualityModel, score_quality
from coursemart.llm.token_counts import count_tokens
from coursemart.llm.token_files import (
    DocumentEncoder,
    read_token_files,
    write_token_files,
)
from coursemart.llm.top_k import quantize, top_k
from coursemart.llm.toxicity import CATEGORY_SEEDS, ClassifierChain, score_toxicity
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import create_scratch_folder


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of each document is covered by word 13-grams from the benchmark."""
    read_table = Platform(spark, source).table
    return find_contamination(read_table("documents"), read_table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's quality, with a third of the documents `held_out` from training."""
    read_table = Platform(spark, source).table
    held_out = assign_fold("doc_id", 3).eqNullSafe(1)
    model = QualityModel.fit(
        read_table("documents"), read_table("labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_quality(read_table("documents"), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector by quantized inner product."""
    embeddings = Platform(spark, source).table("embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, with a fifth of the documents `held_out` from training."""
    docs = Platform(spark, source).table("documents")
    held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, source: Source, *, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 512-token context limit."""
    docs = Platform(spark, source).table("documents")
    return count_tokens(
        docs, vocabulary_file("byte_bpe_50k.json", tokenizers)
    ).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        "n_tokens > 512 AS over_limit",
    )


def encoding_digests(
    spark: SparkSession, source: Source, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded bytes."""
    docs = Platform(spark, source).table("documents")
    codec = ByteCodec(vocabulary_file("byte_bpe_50k.tiktoken", tokenizers))
    return encode(docs, codec, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_checksums(
    spark: SparkSession, source: Source, *, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and CRC-32."""
    file = vocabulary_file("word_bpe_49k.json", tokenizers)
    folder = create_scratch_folder(spark)
    encoder = DocumentEncoder(file, end_id=1, by_word=True)
    write_token_files(Platform(spark, source).table("documents"), folder, encoder)
    tokens_df = read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, source: Source) -> DataFrame:
    """List each document's licences, and locate plain-name mentions of the three most common."""
    scanned = scan_licenses(Platform(spark, source).table("documents"))
    return scanned.withColumn(
        "plain", expr("filter(detections, it -> it.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(plain)) AS n_base",
        "array_min(plain.start) AS first_word",
        "array_max(plain.start) AS last_word",
        "array_join(sort_array(array_distinct(plain.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate class and its number of direct matches."""
    return JaccardJoin().classes(Platform(spark, source).table("documents"))


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Flag toxic documents and score each category, with a third `held_out` from training."""
    read_table = Platform(spark, source).table
    held_out = assign_fold("doc_id", 3).eqNullSafe(1)
    train_labels = read_table("labels").filter(~held_out)
    chain = ClassifierChain.fit(
        read_table("documents"), train_labels, seeds=CATEGORY_SEEDS
    )
    return score_toxicity(read_table("documents"), chain).select(
        "doc_id",
        (col("p_toxic") > 0.5).alias("toxic"),
        col("p_toxic").alias("score"),
        *(f"p_{category}" for category in CATEGORY_SEEDS),
        held_out.alias("held_out"),
    )


JOBS = {
    job.__name__: job
    for job in (
        benchmark_overlap,
        document_languages,
        encoding_digests,
        license_findings,
        near_duplicate_classes,
        nearest_embeddings,
        quality_scores,
        token_counts,
        token_file_checksums,
        toxicity_scores,
    )
}
