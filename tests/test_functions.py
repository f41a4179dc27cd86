"""Tests for column expressions on edge cases that break naive implementations."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursemart.functions import epochs
from coursemart.functions.codes import context_label, network_of
from coursemart.functions.columns import numeric_text_to_long
from coursemart.functions.paths import ancestor_id, piece_count
from coursemart.plans.log_lines import LOG_FIELDS, validate_lines
from tests.support import to_epoch

CASES = {
    "numeric text": (
        "string",
        numeric_text_to_long,
        {
            "5.0": 5,
            " 007 ": 7,
            "-5.9": -5,
            "-.5": 0,
            "9223372036854775807.0": 2**63 - 1,
            "9223372036854775808": None,
            "5.x": None,
            "5\n": None,
            "nan": None,
            ".": None,
            "": None,
            None: None,
        },
    ),
    "path pieces": (
        "string",
        piece_count,
        {"/1/5/9": 4, "/1": 2, "": 1, "/1/": 3, None: None},
    ),
    "first ancestor": (
        "string",
        lambda path: ancestor_id(path, 1),
        {
            "/1/5/9": 1,
            "/1/5": 1,
            "/1": None,
            "/x/5": None,
            "/2.0/5": None,
            "": None,
            None: None,
        },
    ),
    "context": (
        "long",
        context_label,
        {10: "system", 80: "block", 60: None, None: None},
    ),
    "network": (
        "string",
        network_of,
        {
            "010.4.0.9": "010.4",
            "::1": "ipv6",
            "10.4.0.9\n": "unknown",
            "1.2.3": "unknown",
            None: "unknown",
        },
    ),
    "utc time": (
        "long",
        epochs.utc_time,
        {
            0: datetime(1970, 1, 1),
            -1: datetime(1969, 12, 31, 23, 59, 59),
            4102444800: datetime(2100, 1, 1),
            to_epoch("2024-03-10 02:30"): datetime(2024, 3, 10, 2, 30),
            None: None,
        },
    ),
    "wall clock across a change to summer time": (
        "long",
        lambda seconds: epochs.format_timestamp(
            epochs.local_time(seconds, "Europe/Madrid")
        ),
        {
            to_epoch("2024-03-31 00:59:59"): "2024-03-31 01:59:59",
            to_epoch("2024-03-31 01:00"): "2024-03-31 03:00:00",
            to_epoch("2024-03-10 01:30"): "2024-03-10 02:30:00",
        },
    ),
    "week end": (
        "long",
        epochs.week_end,
        {
            to_epoch("2024-01-01") - 1: to_epoch("2024-01-01"),
            to_epoch("2024-01-01"): to_epoch("2024-01-08"),
            -1: 4 * 86400,
        },
    ),
    "month end": (
        "long",
        epochs.month_end,
        {
            to_epoch("2024-02-29 23:59:59"): to_epoch("2024-03-01"),
            to_epoch("2099-12-01"): to_epoch("2100-01-01"),
        },
    ),
    "date": (
        "long",
        epochs.utc_date,
        {-1: date(1969, 12, 31), 86399: date(1970, 1, 1)},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    data_type, expression, expected = CASES[case]
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )

    assert dict(input_df.select("value", expression("value")).collect()) == expected


def compute_expected_rejection_reason(payload):
    try:
        event = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    for name in (
        name for name, data_type in LOG_FIELDS.items() if data_type == "bigint"
    ):
        value = event.get(name)
        is_long = type(value) is int and -(2**63) <= value < 2**63
        if not is_long and (value is not None or name in ("id", "timecreated")):
            return "invalid"
    return None


VALUES = st.one_of(
    st.integers(-(2**63) - 2, 2**63 + 2),
    st.sampled_from([None, True, 1.0, "7", "", [1], {"id": 1}, 2**63 - 1, 2**63]),
    st.text(max_size=4),
)


@st.composite
def payloads(draw):
    """Generate synthetic log lines, many of them deliberately corrupt."""
    fields = st.sampled_from(
        ["id", "timecreated", "userid", "other", "unparsed", "items"]
    )
    event = {"id": 1, "timecreated": 2} | draw(
        st.dictionaries(fields, VALUES, max_size=2)
    )
    text = json.dumps(event, ensure_ascii=draw(st.booleans()))
    offset = draw(st.integers(0, len(text)))
    noise = draw(st.text('{}[],:" \n\\0x', max_size=3))
    return draw(
        st.sampled_from(
            [text, text[:offset], text[:offset] + noise + text[offset:], text + noise]
        )
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(payloads(), min_size=40, max_size=80))
def test_line_validation_matches_strict_json_parser(spark, lines):
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, payload string"
    )

    actual_reasons = {
        lines[row.line_id]: row.reason for row in validate_lines(lines_df).collect()
    }
    assert actual_reasons == {
        line: compute_expected_rejection_reason(line) for line in lines
    }


def test_rejects_json_injection_that_closes_wrapper(spark):
    # Synthetic malicious payload.
    payload = '{"id":1,"timecreated":5}],"items":[{"id":2,"timecreated":5}'
    lines_df = spark.createDataFrame([(payload,)], ["payload"])

    assert validate_lines(lines_df).first().reason == "malformed"


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    expected = {
        "1719446400.25": "1719446400.25",
        " -0.123456789012345678901234567890": "-0.123456789012345678901234567890",
        "1e400": "1e400",
        '{"z": [1.50, 2, "3.5, 4.50\\""], "a": -1E-2}': '{"z":[1.50,2,"3.5, 4.50\\""],"a":-1E-2}',
        '"plain: 1.50"': "plain: 1.50",
        f"[{'1, ' * 50_000}0.10]": f"[{'1,' * 50_000}0.10]",
    }
    lines = [
        (value, f'{{"id":1,"other":{value},"timecreated":5}}') for value in expected
    ]
    validated_df = validate_lines(spark.createDataFrame(lines, ["value", "payload"]))

    assert (
        dict(
            validated_df.filter("reason IS NULL")
            .select("value", "event.other")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid"])
def test_timestamp_overflow_error_includes_column_name(spark, zone):
    input_df = spark.createDataFrame([(2**63 - 1,)], "timeend long")

    with pytest.raises(Exception, match="timeend is too far from 1970"):
        input_df.select(epochs.local_time("timeend", zone)).collect()
