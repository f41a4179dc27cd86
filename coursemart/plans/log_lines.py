"""Parsing and validation of shipped log lines, each expected to hold one event as a JSON object."""

from collections.abc import Iterable
from secrets import randbits, token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    try_subtract,
    when,
)

from coursemart.operators.running import deduplicate_by_key

# The log's columns and their types.
LOG_FIELDS = {
    "id": "bigint",
    "timecreated": "bigint",
    "component": "string",
    "eventname": "string",
    "contextlevel": "bigint",
    "contextinstanceid": "bigint",
    "action": "string",
    "target": "string",
    "crud": "string",
    "origin": "string",
    "ip": "string",
    "courseid": "bigint",
    "userid": "bigint",
    "other": "string",
}
LINE_SCHEMA = "line_id bigint, file_name string, received_at bigint, payload string"

# A line is late if it is received more than this many seconds after its event.
LATE_THRESHOLD_SECONDS = 3600

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Resumes at the end of the previous match, skips strings and integers, and captures the next
# non-integer number.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)


def _wrap_decimals(payload: Column, wrapper_key: str) -> Column:
    """Wrap each decimal as a string in an object, so the parser does not round it to a double."""
    wrapped = regexp_replace(
        payload, _NEXT_DECIMAL_PATTERN, f'$1{{"{wrapper_key}":"$2"}}'
    )
    return when(payload.rlike(r"[:,\[]\s*+-?\d++[.eE]"), wrapped).otherwise(payload)


def _unwrap_decimals(text: Column, wrapper_key: str) -> Column:
    unwrapped = regexp_replace(text, rf'\{{"{wrapper_key}":"([^"]+)"\}}', "$1")
    return when(text.contains(wrapper_key), unwrapped).otherwise(text)


def log_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given log columns."""
    return ", ".join(f"{name} {LOG_FIELDS[name]}" for name in columns)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed `event` and its rejection `reason`, which is null for valid lines.

    A 'malformed' line is not exactly one JSON object. An 'invalid' line is well-formed but lacks
    an integer id or timestamp, or has a non-integer value in another numeric field. Only rejected
    lines keep their `payload`.
    """
    # Spark stops parsing after the first value, so trailing text would go undetected. Each payload
    # is therefore parsed inside an array and must be followed directly by a sentinel. The sentinel
    # and the array's key are random, so a payload cannot spoof them.
    wrapper_key = f"_{token_hex(12)}"
    sentinel = randbits(63)
    payload = _wrap_decimals(col("payload"), wrapper_key)
    envelope = concat(
        lit(f'{{"{wrapper_key}":['), payload, lit(f',{{"id":{sentinel}}}]}}')
    )

    def parse_envelope(item_schema: str) -> Column:
        return from_json(
            envelope,
            f"{wrapper_key} array<struct<{item_schema}>>, unparsed string",
            _STRICT_JSON_OPTIONS,
        )

    def is_single_object(items: Column) -> Column:
        return get(items, 0).isNotNull() & (
            get(items, 1)["id"].try_cast("long") == sentinel
        )

    items = col("_parsed")[wrapper_key]
    event = get(items, 0)
    is_valid = (
        is_single_object(items)
        & col("_parsed.unparsed").isNull()
        & event["id"].isNotNull()
        & event["timecreated"].isNotNull()
    )
    reason = (
        when(is_valid, None)
        .when(is_single_object(parse_envelope("id string")[wrapper_key]), "invalid")
        .otherwise("malformed")
    )
    fields = (
        (
            _unwrap_decimals(event[field], wrapper_key)
            if dtype == "string"
            else event[field]
        ).alias(field)
        for field, dtype in LOG_FIELDS.items()
    )
    # `explode` parses each row once; a plain column would be re-parsed by every downstream filter.
    parsed = lines.withColumn(
        "_parsed", explode(array(parse_envelope(log_schema(LOG_FIELDS))))
    )
    validated = parsed.withColumns({"event": struct(*fields), "reason": reason}).drop(
        "_parsed"
    )
    return validated.withColumn("payload", when(isnotnull("reason"), col("payload")))


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their rejection reasons."""
    return validated.filter("reason IS NOT NULL").drop("event")


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return the events from valid lines, each with its line id, file name and receipt time."""
    return validated.filter("reason IS NULL").select(
        "event.*", "line_id", "file_name", "received_at"
    )


def deduplicate_events(valid_events: DataFrame) -> DataFrame:
    """Deduplicate events by `id`, keeping the row with the lowest `line_id`."""
    return deduplicate_by_key(valid_events, "id", min_by, "line_id")


def delivery_delay() -> Column:
    """Return the delay in seconds between event time and receipt time."""
    return try_subtract("received_at", "timecreated")
