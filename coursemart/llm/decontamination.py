"""Benchmark contamination detection in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
)

from coursemart.functions.columns import or_zero
from coursemart.llm.documents import (
    fold_case,
    document_key,
    extract_words,
    anti_join_documents,
)
from coursemart.llm.positional_index import PositionalIndex
from coursemart.operators.joins import join_totals
from coursemart.sources.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / CONTAMINATION_DENOMINATOR of its words are matched.
CONTAMINATION_DENOMINATOR = 20


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct word n-grams as `terms`. Shorter items yield a single n-gram."""
    return (
        benchmark.select(
            "item_id", transform(extract_words("text"), fold_case).alias("words")
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {ngram_size:d} + 1, 1))) AS first",
        )
        .select(
            col("item_id").cast("string"),
            F.slice("words", "first", ngram_size).alias("terms"),
        )
        .distinct()
    )


def _find_overlap_spans(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int, slack: int
) -> DataFrame:
    """Return `n_words`, matched word `spans` and matching `item_ids` for each `doc` with words."""
    ngrams = _extract_benchmark_ngrams(benchmark, ngram_size)
    phrases = materialize(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = materialize(index.search(phrases, slack))

    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.join(
            phrases.select("phrase_id", size("terms").alias("length")), "phrase_id"
        )
        .withColumn("end", col("start") + col("length"))
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    matched_items = (
        matches.select("doc", "phrase_id")
        .distinct()
        .join(ngrams.join(phrases, "terms").select("phrase_id", "item_id"), "phrase_id")
        .groupBy("doc")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return index.lengths().join(spans, "doc", "left").join(matched_items, "doc", "left")


def _flag_contaminated(overlap: DataFrame, threshold_denominator: int) -> DataFrame:
    coalesced_arrays = {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    return (
        overlap.withColumns(coalesced_arrays | {"n_words": or_zero("n_words")})
        .withColumn(
            "n_hit",
            expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND {threshold_denominator:d} * n_hit >= n_words"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
    slack: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Find each row's overlap with the `window`-word n-grams of a benchmark (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit`, `contaminated`, matched word `spans` (zero-based, end
    exclusive) and sorted `item_ids` as strings. `slack` also allows proximity matches, each counted
    as the length of its n-gram. Pass a prebuilt `index` of these documents to reuse it.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing.
    Words covered by multiple n-grams count once. Each row is evaluated on its own text, even if its
    id is null or duplicated. Items with a null id still match but are omitted from `item_ids`.
    Other columns are ignored.
    """
    overlap = _find_overlap_spans(
        index or PositionalIndex.build(docs), benchmark, window, slack
    )
    docs_with_overlap = join_totals(
        docs.select(document_key().alias("doc")), overlap, "doc", "left"
    )
    columns = ["doc.doc_id", "n_words", "n_hit", "contaminated", "spans", "item_ids"]
    return _flag_contaminated(docs_with_overlap, threshold_denominator).select(columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    flagged_docs = _flag_contaminated(
        _find_overlap_spans(PositionalIndex.build(docs), benchmark, window, 0),
        threshold_denominator,
    )
    return anti_join_documents(
        docs, materialize(flagged_docs.filter("contaminated").select("doc"))
    )
