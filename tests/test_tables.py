"""Tests for table writes, partition rewrites and crash recovery."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricemart.sources.files import Folder
from pricemart.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    Partitioning,
    Table,
    IncompleteRewriteError,
)
from tests.support import SimulatedCrash, list_data_files, make_df, collect_rows

SCHEMA = "date_id int, amount bigint"
INITIAL_ROWS = [(20240101, 1), (20240201, 2), (None, 3)]


@pytest.fixture
def table(spark, location):
    table = PartitionedTable(
        spark, location, SCHEMA, Partitioning.by_month(F.col("date_id"))
    )
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def sum_amount_by_date(rows):
    return rows.groupBy("date_id").agg(F.sum("amount").alias("amount"))


def test_missing_table_reads_as_empty(spark, location):
    df = Table(spark, location, SCHEMA).read()
    assert df.dtypes == [("date_id", "int"), ("amount", "bigint")]
    assert df.isEmpty()


def test_insert_missing_skips_existing_keys(spark, location):
    table = Table(spark, location, SCHEMA)
    table.insert_missing(make_df(spark, SCHEMA, INITIAL_ROWS), ["date_id"])
    files_before = list_data_files(location)
    table.insert_missing(make_df(spark, SCHEMA, INITIAL_ROWS), ["date_id"])
    assert list_data_files(location) == files_before
    table.insert_missing(make_df(spark, SCHEMA, [*INITIAL_ROWS, (5, 5)]), ["date_id"])
    assert collect_rows(table.read()) == Counter([*INITIAL_ROWS, (5, 5)])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    february_files = list_data_files(f"{table.path}/month_id=202402")
    changes = [(20240101, 9), (20240301, 8), (None, 7)]
    table.upsert(make_df(spark, SCHEMA, changes), ["date_id"])
    assert collect_rows(table.read()) == Counter([*changes, (20240201, 2)])
    assert list_data_files(f"{table.path}/month_id=202402") == february_files
    assert not list_data_files(f"{table.path}/_pending")


def test_rewrite_can_empty_partition(table):
    table.rewrite({202401, 202402}, lambda rows: rows.filter("amount = 2"))
    assert collect_rows(table.read()) == Counter(INITIAL_ROWS[1:])


def test_rewrite_rejects_rows_outside_target_partitions(table):
    with pytest.raises(ValueError, match="other partitions"):
        table.rewrite(
            {202401}, lambda rows: rows.withColumn("date_id", F.lit(20240202))
        )
    assert collect_rows(table.read()) == Counter(INITIAL_ROWS)


def test_merge_is_idempotent_per_batch_id(spark, table):
    for batch_id in [0, 0, 1, 0]:
        table.merge(
            make_df(spark, SCHEMA, [(20240101, 10)]),
            sum_amount_by_date,
            batch_id=batch_id,
        )
    assert collect_rows(table.read({202401})) == {(20240101, 21): 1}


@pytest.mark.parametrize("marker", ["_READY", "_applied/batch-0", "_PUBLISHED"])
def test_batch_retried_after_crash_is_applied_exactly_once(
    spark, table, monkeypatch, marker
):
    batch_df = make_df(spark, SCHEMA, [(20240101, 10), (20240301, 10)])
    original_add_marker = Folder.add_marker

    def crash_on_marker(folder, name):
        if name == marker:
            raise SimulatedCrash
        original_add_marker(folder, name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "add_marker", crash_on_marker)
        table.merge(batch_df, sum_amount_by_date, batch_id=0)
    table.merge(batch_df, sum_amount_by_date, batch_id=0)
    assert collect_rows(table.read()) == Counter(
        [(20240101, 11), (20240301, 10), *INITIAL_ROWS[1:]]
    )


def test_recover_restores_rows_after_crash_between_delete_and_replace(
    table, monkeypatch
):
    def delete_january_files_and_crash(*_):
        for file in list_data_files(f"{table.path}/month_id=202401"):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_publish", delete_january_files_and_crash)
        table.rewrite({202401}, lambda rows: rows)
    table.recover()
    assert collect_rows(table.read()) == Counter(INITIAL_ROWS)


@pytest.mark.parametrize("moves", [1, 3])
def test_read_raises_on_incomplete_rewrite_until_recovered(table, monkeypatch, moves):
    allowed_moves = iter(range(moves))
    original_move_entry = Folder.move_entry

    def move_or_crash(*args):
        if next(allowed_moves, None) is None:
            raise SimulatedCrash
        original_move_entry(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_entry", move_or_crash)
        table.rewrite(
            {202401, 202402}, lambda rows: rows.withColumn("amount", F.lit(0))
        )
    with pytest.raises(IncompleteRewriteError):
        table.read()
    pending_inodes = {
        file.stat().st_ino for file in list_data_files(f"{table.path}/_pending")
    }
    table.recover()
    assert collect_rows(table.read()) == Counter(
        [(20240101, 0), (20240201, 0), (None, 3)]
    )
    assert pending_inodes and pending_inodes <= {
        file.stat().st_ino for file in list_data_files(table.path)
    }


def test_keyed_table_skips_replayed_batches_and_compacts_files(
    spark, location, monkeypatch
):
    monkeypatch.setattr("pricemart.sources.tables.FILES_BEFORE_FOLDING", 2)
    totals = KeyedTable(
        spark, location, SCHEMA, ["date_id"], sum_amount_by_date, buckets=1
    )
    for batch_id in [0, 1, 1, 2, 2]:
        totals.add(make_df(spark, SCHEMA, INITIAL_ROWS), batch_id)
    assert collect_rows(totals.read()) == Counter(
        (key, 3 * amount) for key, amount in INITIAL_ROWS
    )
    assert len(list_data_files(location)) == 1


def test_write_rejects_mismatched_partitioning_or_schema(spark, table):
    daily_table = PartitionedTable(
        spark, table.path, SCHEMA, Partitioning.by_day(F.col("date_id"))
    )
    with pytest.raises(ValueError, match="divided by month_id"):
        daily_table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    single_column_table = PartitionedTable(
        spark, table.path, "date_id int", table.partitioning
    )
    with pytest.raises(ValueError, match="other columns"):
        single_column_table.rewrite({202401}, lambda rows: rows)
    assert collect_rows(table.read()) == Counter(INITIAL_ROWS)


def test_batch_table_keeps_first_successful_write_per_batch_id(spark, location):
    table = BatchTable(spark, location, SCHEMA)
    for batch_id, row in zip([0, 0, 1], INITIAL_ROWS):
        table.append_once(make_df(spark, SCHEMA, [row]), batch_id)
    assert collect_rows(table.read()) == Counter([INITIAL_ROWS[0], INITIAL_ROWS[2]])
