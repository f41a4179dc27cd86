"""A positional inverted index in Parquet, with join-based phrase and proximity search."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from coursemart.llm.documents import (
    fold_case,
    document_key,
    prefilter_by_keys,
    extract_words,
)
from coursemart.sources.scratch import materialize, create_scratch_folder

# Broadcast phrases up to this size; above it, phrases and postings are both shuffled by term.
BROADCAST_BYTES = 64 << 20

_ROW_BYTES = 56
_MAX_PUSHDOWN_TERMS = 10
_WRITE_OPTIONS = {
    # Keeps the terms of a whole row group dictionary-encoded.
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.block.size": str(64 << 20),
}


def _doc_key() -> Column:
    return struct("doc_id", "text_hash").alias("doc")


class PositionalIndex:
    """An index with one posting per word occurrence and a `lexicon` of each term's `frequency`.

    A `term` is the 64-bit hash of a word, so postings have a fixed width and are sorted and joined
    as integers. Each `postings` file covers a subset of documents and is sorted by term, so posting
    lists are contiguous within a file. Results are keyed by `doc` (see `documents.document_key`).
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.postings = spark.read.parquet(f"{folder}/postings")
        self.lexicon = spark.read.parquet(f"{folder}/lexicon")

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> "PositionalIndex":
        """Index full texts into a new `folder`, by default a scratch folder for this application.

        Each task indexes its own documents, which avoids shuffling postings and skew on hot terms.
        """
        spark = docs.sparkSession
        folder = folder or create_scratch_folder(spark)
        (
            docs.select(document_key().alias("doc"), "text")
            .select("doc", posexplode(extract_words("text")).alias("position", "word"))
            .select(xxhash64(fold_case(col("word"))).alias("term"), "doc.*", "position")
            .sortWithinPartitions("term")
            .write.options(**_WRITE_OPTIONS)
            .parquet(f"{folder}/postings")
        )
        terms = spark.read.parquet(f"{folder}/postings").groupBy("term")
        terms.agg(count("*").alias("frequency")).write.parquet(f"{folder}/lexicon")
        return cls(spark, folder)

    def lengths(self) -> DataFrame:
        """Return `n_words` for each `doc` with at least one word."""
        last = self.postings.groupBy("doc_id", "text_hash").agg(
            F.max("position").alias("last")
        )
        return last.select(_doc_key(), (col("last").cast("long") + 1).alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences (`doc`, `phrase_id`, `start`) of phrases (`phrase_id`, `terms`).

        The first term is at `start`, and each later term is at its offset from `start` or up to
        `slop` words after that; a slop of 0 is an exact phrase match. Empty phrases never match.
        Phrase ids must be unique.

        Candidate start positions come from shifting the posting lists of a phrase's two rarest
        terms by their offsets and intersecting them. Other terms are checked only for candidates.
        """
        term_offsets, maybe_broadcast = self._places(phrases, slop)
        keys = ["start", "phrase_id", "doc", "n_terms"]
        anchors = term_offsets.filter("rarity < 2")
        candidates = materialize(
            self._lists_of(anchors)
            .join(maybe_broadcast(anchors), "term")
            .withColumns({"start": col("position") - col("offset"), "doc": _doc_key()})
            .filter("start >= 0")
            .groupBy(*keys)
            .agg(expr("min(rarity) < max(rarity) AS both"))
            .filter("both OR n_terms = 1")
            .select(*keys)
        )
        postings = prefilter_by_keys(self.postings, candidates).select(
            "position", "term", _doc_key()
        )
        confirmed = (
            candidates.join(
                maybe_broadcast(term_offsets.filter("rarity >= 2").drop("n_terms")),
                "phrase_id",
            )
            .withColumn("position", col("start") + col("offset"))
            .join(postings, postings.columns, "left_semi")
            .groupBy(*keys)
            .agg((count_distinct if slop else count)("rarity").alias("found"))
            .filter("found = n_terms - 2")
        )
        columns = ["doc", "phrase_id", "start"]
        return confirmed.select(columns).union(
            candidates.filter("n_terms <= 2").select(columns)
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        """Return postings, with a pushdown filter on `terms` to skip pages if there are few."""
        term_rows = terms.select("term").distinct().take(_MAX_PUSHDOWN_TERMS + 1)
        if len(term_rows) > _MAX_PUSHDOWN_TERMS:
            return self.postings
        return self.postings.filter(col("term").isin([row.term for row in term_rows]))

    def _places(
        self, phrases: DataFrame, slop: int
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Return each allowed `offset` of each phrase `term`, with its `rarity` rank (0 is rarest).

        Also returns a function that adds a broadcast hint if the estimated size is small enough.
        """
        terms = materialize(
            phrases.select(
                "phrase_id",
                size("terms").alias("n_terms"),
                posexplode("terms").alias("offset", "term"),
            ).withColumn("term", xxhash64("term"))
        )
        estimated_bytes = terms.count() * _ROW_BYTES * (slop + 1)
        maybe_broadcast = (
            broadcast if estimated_bytes <= BROADCAST_BYTES else lambda df: df
        )
        # The inner join drops terms missing from the corpus; the size check drops their phrases.
        term_offsets = (
            self.lexicon.join(maybe_broadcast(terms), "term")
            .groupBy("phrase_id", "n_terms")
            .agg(
                expr(
                    "sort_array(collect_list(struct(frequency, offset, term))) AS ranked"
                )
            )
            .filter("size(ranked) = n_terms")
            .selectExpr("phrase_id", "n_terms", "posexplode(ranked) AS (rarity, it)")
            .selectExpr("*", f"it.offset + if(it.offset > 0, {slop:d}, 0) AS latest")
            .withColumn("offset", explode(sequence("it.offset", "latest")))
            .select("phrase_id", "n_terms", "rarity", "it.term", "offset")
        )
        return materialize(term_offsets), maybe_broadcast
