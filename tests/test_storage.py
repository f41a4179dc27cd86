"""Test table recovery from failed or interrupted loads, and delimited text round trips."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, current_date, floor, lit, nullif

from coursemart.operators.merges import replace_keys
from coursemart.sources.delimited import read_delimited, write_delimited
from coursemart.sources.files import Location
from coursemart.sources.scratch import materialize, create_scratch_folder, staged
from tests.support import assert_rows, inject_failure, parquet_files, stopped_at


@pytest.mark.parametrize("partitioned", [False, True])
def test_failed_or_interrupted_load_preserves_existing_rows(spark, store, partitioned):
    table = store.table("numbers", col("id") if partitioned else None)
    table.replace(spark.range(2))

    with pytest.raises(Exception, match="source is down"):
        table.replace(inject_failure(spark.range(5)))
    with stopped_at(Location, "create_text"):
        table.replace(spark.range(5))
    assert_rows(table.read(), "id", (0,), (1,))

    table.replace(table.read().select((col("id") + 1).alias("id")))
    assert_rows(table.read(), "id", (1,), (2,))
    assert_rows(spark.read.parquet(*table.folders()), "id", (1,), (2,))


def test_partitions_are_overwritten_and_dropped_independently(spark, store, target):
    table = store.table("numbers", nullif(floor(col("id") / 10), lit(9)))
    table.replace(spark.createDataFrame([(-1,), (1,), (11,), (21,), (91,)], "id long"))
    files_before = parquet_files(Path(target))

    table.replace(spark.range(12, 14), partitions=["2"])

    assert table.partitions() == ["-1", "0", "1", "none"]
    assert_rows(table.read(), "id", (-1,), (1,), (12,), (13,), (91,))
    assert_rows(table.read(["1", "2"]), "id", (12,), (13,))
    assert files_before.items() <= parquet_files(Path(target)).items()
    assert [Path(folder).name for folder in table.retired_folders()] == [
        "part=1.a",
        "part=2.a",
    ]


def test_load_preserves_unrelated_files_in_target(spark, store, target):
    unrelated_file = Path(target, "numbers", "note.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")

    for _ in range(3):
        store.publish("numbers", spark.range(3))

    assert unrelated_file.read_text() == "mine"


@pytest.mark.parametrize("name", ["", "..", "../elsewhere", "/elsewhere"])
def test_store_rejects_path_traversal(store, name):
    with pytest.raises(ValueError, match="inside the target"):
        store.folder(name)


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        store.table("nothing_here").read()


def test_ledger_rejects_schema_mismatch(spark, store):
    ledger = store.ledger("events", current_date())
    ledger.append(spark.range(1))

    with pytest.raises(ValueError, match="other columns"):
        ledger.append(spark.range(1).selectExpr("string(id) AS id"))


def test_uncommitted_files_from_killed_append_are_not_published(spark, store, target):
    ledger = store.ledger("events", lit("2024-01-01"))
    ledger.append(spark.range(1))
    task_output_path = "_temporary/0/task_202401010000_0001_m_000000/month=2024-01-01"
    spark.range(1, 2).write.parquet(f"{target}/events/data/{task_output_path}")
    assert [Path(folder).name for folder in ledger.abandoned_folders()] == [
        "_temporary"
    ]

    ledger.append(spark.range(1, 2))

    assert_rows(ledger.read(), "id", (0,), (1,))


def test_interrupted_rewrite_completes_on_next_access(spark, store, target):
    ledger = store.ledger("events", col("time"))
    rows = [(1, datetime(2024, 1, 5)), (2, datetime(2024, 2, 5)), (3, None)]
    ledger.append(spark.createDataFrame(rows, "id long, time timestamp_ntz"))

    with stopped_at(DataFrameWriter, "parquet", after=1):
        updated_df = ledger.read().filter("id > 1").withColumn("id", col("id") * 10)
        ledger.replace_months(updated_df)
    # Simulate a crash between deleting February's old files and moving in the new ones.
    for file in parquet_files(Path(target, "events/data/month=2024-02-01")):
        file.unlink()

    assert_rows(ledger.read(), "id", (1,), (20,), (30,))


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    materialized_file = get_first_input_file(materialize(spark.range(3)))
    with staged(spark.range(3)) as staged_df:
        staged_file = get_first_input_file(staged_df)

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert materialized_file.exists() and not staged_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text() | st.text('|"\\\r\n #\x00\ufeff'), min_size=30))
@example(
    ["", None, " a ", '""', "\\", "\r", "\r\n", "\\N", "null", "007", "#", "é" * 70_000]
)
def test_delimited_text_round_trips(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("export"))
    rows = [(text, index or None, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number long, last string")

    write_delimited(df, folder)

    assert_rows(read_delimited(spark, folder, df.schema), "*", *rows)


def test_mart_stores_only_latest_load_as_plain_parquet(spark, store, target):
    mart = store.mart("numbers")
    mart.replace(spark.range(2))
    with pytest.raises(Exception, match="source is down"):
        mart.replace(inject_failure(spark.range(5)))

    mart.replace(mart.read().selectExpr("id + 10 AS shifted"))

    assert_rows(spark.read.parquet(f"{target}/numbers/data"), "*", (10,), (11,))
    assert {file.parent for file in parquet_files(Path(target))} == {
        Path(target, "numbers/data")
    }


def test_source_failure_preserves_previous_export(spark, target):
    write_delimited(spark.range(2), target)
    with pytest.raises(Exception, match="source is down"):
        write_delimited(inject_failure(spark.range(5)), target)

    assert_rows(read_delimited(spark, target, spark.range(0).schema), "id", (0,), (1,))


def test_range_partitions_split_as_table_grows_and_preserve_key_lookups(spark, store):
    def make_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "id * id * id AS id", "sha1(string(id)) AS load"
        )

    table = store.ranged_table("numbers", "id", range_bytes=50_000)
    table.replace(make_df(-3000, 3000))
    initial_partition_count = len(table.partitions())
    replace_keys(table, make_df(2000, 20_000).select("id"), make_df(2000, 20_000))

    assert 3 < initial_partition_count < len(table.partitions()) / 3
    assert table.read().count() == 23_000
    for key in (-3000, 0, 2999, 19_999):
        partition_df = table.read(table.partitions_of(make_df(key, key + 1)))
        assert (
            partition_df.count() < 2500
            and partition_df.filter(col("id") == key**3).count() == 1
        )
