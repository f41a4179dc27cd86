"""Tests for the command-line interface."""

from datetime import date

import pytest
from coursemart.cli import build_parser, run
from coursemart.jobs import JOBS
from coursemart.sources.store import Store
from tests.support import assert_rows, table


def parse_command(command):
    return build_parser().parse_args(command.split())


def test_every_job_shows_docstring_in_help(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_option_types_are_inferred_from_job_signature():
    args = parse_command(
        "approx_category_reach --source s --target t --ranges 1 14 --day 2024-06-01"
    )

    assert (args.ranges, args.day, args.as_of) == (
        [1, 14],
        date(2024, 6, 1),
        date.today(),
    )
    assert (
        parse_command("dropout_risk --source s --target t --no-retrain").retrain
        is False
    )


def test_job_that_writes_output_requires_target(capsys):
    with pytest.raises(SystemExit):
        parse_command("course_catalog --source s")

    assert "--target" in capsys.readouterr().err


def test_report_is_saved_under_job_name(spark, source, target):
    source_dir = source(log=table("timecreated", (0,), (100,), (201,)))

    run(
        spark,
        parse_command(
            f"log_silences --source {source_dir} --target {target} --longer-than 100"
        ),
    )

    assert_rows(
        Store(spark, target).mart("log_silences").read(),
        "seconds events_hour_before",
        (101, 2),
    )


def test_save_as_writes_load_job_result(spark, source, store, target):
    source_dir = source(next_courses=[{"id": 4}])

    run(
        spark,
        parse_command(
            f"catalog_merge --source {source_dir} --target {target} --save-as changes"
        ),
    )

    assert_rows(store.mart("changes").read(), "id change", (4, "insert"))
