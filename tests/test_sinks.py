"""Tests for atomic table commits, shared scratch storage and scratch cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gridledger.session import default_setting, run_concurrently
from gridledger.sinks.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    get_shared_folder,
)
from gridledger.sinks.table import StoredTable
from gridledger.sources.schemas import DATE, TEXT, make_schema
from tests.stops import stopped_at

SCHEMA = make_schema(day=DATE, name=TEXT)
ROWS = [
    (date(2023, 5, 1), "a"),
    (date(2024, 1, 1), "b"),
    (date(2024, 1, 2), "c"),
    (None, "d"),
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def open_table(spark, out_dir):
    return lambda **options: StoredTable(
        spark, f"{out_dir}/t", SCHEMA, day=F.col("day"), **options
    )


def names(df):
    return "".join(sorted(row.name for row in df.collect()))


def test_new_table_is_created_empty_with_schema(spark, open_table, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{out_dir}/t").read()
    open_table().create_if_absent()
    reopened_df = StoredTable(spark, f"{out_dir}/t").read()
    assert reopened_df.schema == SCHEMA and reopened_df.isEmpty()


def test_columns_are_matched_by_name(open_table, rows):
    open_table().append(rows.select("name", F.lit(1).alias("extra"), "day"))
    assert set(open_table().read().collect()) == set(ROWS)


@pytest.mark.parametrize("grain", ["day", "month", "year"])
@pytest.mark.parametrize("is_stored", [True, False])
def test_rewrite_can_empty_partitions_at_any_grain(open_table, rows, grain, is_stored):
    table = open_table(grain=grain, initial=rows)
    if is_stored:
        table.create_if_absent()
    assert names(table.read([20240101, 20240102])) == "bc"
    should_delete = F.col("name").isin("a", "c", "d")
    table.rewrite(
        table.days_of(rows.filter(should_delete)), lambda df: df.filter(~should_delete)
    )
    assert names(open_table().read()) == "b"


def test_rewrite_preserves_other_partitions_and_earlier_snapshots(open_table, rows):
    table = open_table()
    table.overwrite(rows)
    snapshot_df = table.read()
    january_files = table.read([20240101]).inputFiles()
    table.rewrite([20230520], lambda df: df.withColumn("name", F.lit("z")))
    assert (names(snapshot_df), names(table.read())) == ("abcd", "bcdz")
    assert table.read([20240101]).inputFiles() == january_files
    assert table.days_changed_since(1) == {20230520}


def test_failure_before_commit_leaves_table_unchanged(open_table, rows):
    open_table().overwrite(rows, batch=1)
    with stopped_at("t", 2):
        open_table().rewrite([20240101], lambda df: df.limit(0), journal=rows, batch=2)
    table = open_table()
    assert names(table.read()) == "abcd" and table.journal(SCHEMA).isEmpty()
    assert table.has_batch(1) and not table.has_batch(2)


def test_unused_folders_contain_exactly_the_unreferenced_files(
    open_table, rows, out_dir
):
    table = open_table()
    table.overwrite(rows)
    table.rewrite([20230501], lambda df: df, journal=rows)
    with stopped_at("t", 3):
        table.append(rows)

    referenced = {
        urlparse(f).path for f in table.read().union(table.journal(SCHEMA)).inputFiles()
    }
    unused = {
        str(f)
        for folder in table.unused_folders()
        for f in Path(folder).rglob("*.parquet")
    }
    assert (
        unused
        and unused == set(map(str, Path(out_dir).rglob("*.parquet"))) - referenced
    )


def test_commit_from_stale_writer_is_rejected(open_table, rows):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.append(rows)
    with pytest.raises(FileExistsError):
        stale_writer.append(rows)
    assert names(open_table().read()) == "abcd"


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark, rows):
    unscoped_df = materialize(rows)
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(rows).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not scoped_file.exists()
    assert names(unscoped_df) == "abcd"


def test_materialize_result_keeps_output_and_deletes_intermediates(spark):
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.iterdir())
    result_df = materialize_result(
        spark, lambda: materialize(spark.range(9)).groupBy().sum()
    )
    assert len(set(shared_folder.iterdir()) - paths_before) == 1
    assert result_df.first() == (36,)


def test_local_mode_creates_shared_folder_once():
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(get_shared_folder(session)).is_dir()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_finishes_other_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_default_setting_does_not_override_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(session, config_key, "7"):
        assert session.conf.get(config_key) == "7"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "3")
    with default_setting(session, config_key, "7"):
        assert session.conf.get(config_key) == "3"
