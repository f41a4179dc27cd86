"""Licence detection with prioritized regex rules, using only built-in Spark expressions."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    from_json,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from coursemart.llm.documents import extract_words
from coursemart.llm.license_rules import RULES, Rule
from coursemart.sources.scratch import materialize

_RULE_FIELDS = (
    "priority: int, label: string, confidence: double, base: boolean, pattern: string"
)

# The only non-ASCII character that lowercases to a single ASCII letter.
_KELVIN_SIGN = "\N{KELVIN SIGN}"


def _rules_by_keyword(rules: Sequence[Rule]) -> Column:
    """Build a keyword-to-rules map literal. Matches include exactly one space before each word."""
    rule_map = defaultdict(list)
    for priority, rule in enumerate(rules):
        overrides = {"priority": priority, "pattern": f" (?:{rule.pattern})(?= )"}
        rule_map[rule.keyword].append(rule._asdict() | overrides)
    return from_json(
        lit(json.dumps(rule_map)), f"map<string, array<struct<{_RULE_FIELDS}>>>"
    )


def _count_words(piece: Column) -> Column:
    return octet_length(piece) - octet_length(replace(piece, lit(" ")))


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the matching rules per `row` id, with word counts for their matches and gaps."""
    rule_map = _rules_by_keyword(rules)
    line = col("line")

    def measure_matches(rule: Column) -> Column:
        matches = regexp_extract_all(line, rule["pattern"], 0)
        return struct(
            rule.dropFields("pattern").alias("rule"),
            transform(split(line, rule["pattern"]), _count_words).alias("gap"),
            transform(matches, _count_words).alias("length"),
        )

    lowered = lower(
        replace("text", lit(_KELVIN_SIGN), lit("\N{REPLACEMENT CHARACTER}"))
    )
    keywords = array_intersect("words", map_keys(rule_map))
    padded_text = concat(lit(" "), array_join("words", " "), lit(" "))
    matching_rules = F.filter("gated", lambda rule: regexp_like(line, rule["pattern"]))
    return (
        docs.select("doc_id", extract_words(lowered).alias("words"))
        .withColumn(
            "gated", flatten(transform(keywords, lambda keyword: rule_map[keyword]))
        )
        .withColumn("line", when(size("gated") > 0, padded_text))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            transform(matching_rules, measure_matches).alias("matched"),
        )
    )


def _explode_detections(matched_df: DataFrame) -> DataFrame:
    """Return one row per match, with word offsets `start` (inclusive) and `end` (exclusive)."""
    match_window = Window.partitionBy("row", "priority").orderBy("number")
    return (
        matched_df.selectExpr("row", "inline(matched)")
        .repartition("row")
        .selectExpr(
            "row", "rule.*", "posexplode(arrays_zip(gap, length)) AS (number, it)"
        )
        .filter("it.length IS NOT NULL")
        .withColumn("end", F.sum(expr("it.gap + it.length")).over(match_window))
        .withColumn("start", expr("end - it.length"))
        .drop("number", "it")
    )


def _resolve_overlaps(detections: DataFrame) -> DataFrame:
    """Flag nested matches as `suppressed`, then resolve the remaining overlaps by rule priority."""
    span_window = Window.partitionBy("row").orderBy("start", desc("end"), "priority")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    best = F.min(expr("if(inside, NULL, priority)")).over(
        Window.partitionBy("row", "word")
    )
    return (
        detections.withColumn(
            "inside", coalesce(max_prev_end >= col("end"), lit(False))
        )
        .withColumn("word", expr("explode(sequence(start, end - 1))"))
        .withColumn("loses", col("inside") | (col("priority") > best))
        .groupBy(detections.columns)
        .agg(bool_or("loses").alias("suppressed"))
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections` in text order, sorted `labels` and `score` per row.

    Each detection has `start` and `end` word offsets (zero-based, end exclusive), its rule's
    `priority`, `label`, `confidence` and `base`, and a `suppressed` flag. Labels come from
    unsuppressed detections and all base detections; the score is their maximum confidence.

    Null and empty texts have no words, no labels and a score of 0. Texts are not truncated. If two
    rules match the same span, the earlier rule takes precedence. The output has one row per input
    row, including duplicates and null ids, so empty input gives empty output. Other input columns
    are ignored.
    """
    matched_df = materialize(_match_rules(docs, rules))
    detection = struct(
        "start", "end", "priority", "label", "confidence", "base", "suppressed"
    )
    detections_df = (
        _resolve_overlaps(_explode_detections(matched_df))
        .groupBy("row")
        .agg(sort_array(collect_list(detection)).alias("detections"))
    )
    return (
        matched_df.join(detections_df, "row", "left")
        .withColumn("detections", coalesce("detections", array()))
        .withColumn(
            "standing", expr("filter(detections, it -> it.base OR NOT it.suppressed)")
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "detections",
            "sort_array(array_distinct(standing.label)) AS labels",
            "coalesce(array_max(standing.confidence), 0D) AS score",
        )
    )
