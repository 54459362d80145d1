"""Test that streaming jobs match batch results across micro-batch boundaries, restarts and replays."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pricemart.queries import price_streams
from pricemart.sources.inputs import InputReader
from pricemart.sources.topics import from_kafka
from pricemart.sources.warehouse import ParquetWarehouse
from pricemart.streaming.prices import FeedLoader, QuoteBreachJob, StatusAlertJob
from tests.support import (
    add_input_file,
    assert_matches_sql,
    list_data_files,
    day,
    make_staged_line,
    make_order,
    make_topic_record,
    collect_rows,
)

MIDNIGHT_EPOCH_SECONDS = 1_710_028_800


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a reader for a temporary input directory."""
    return InputReader(spark, str(tmp_path / "inbox"))


def split_into_thirds(folder, table_name, *order_by):
    """Split an input table into three chunks. Rows stay unsorted unless ``order_by`` is given."""
    rows = pq.read_table(f"{folder}/{table_name}.parquet")
    rows = (
        rows.sort_by([(column, "ascending") for column in order_by])
        if order_by
        else rows
    )
    chunk_size = len(rows) // 3 + 1
    return [rows.slice(start, chunk_size) for start in range(0, len(rows), chunk_size)]


def delete_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash just after a batch was written."""
    commits_dir = Path(job.location, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def run_with_crash_and_restart(make_job, inbox, chunks_by_table):
    """Process two chunks of each table, simulate a crash, then restart with the last chunk added."""

    def process_chunks(indices):
        for name, chunks in chunks_by_table.items():
            for index in indices:
                add_input_file(inbox.folder, name, chunks[index])
        return make_job().run(
            *[inbox.stream(name, files_per_batch=1) for name in chunks_by_table]
        )

    process_chunks([0, 1])
    delete_last_commit(make_job())
    return process_chunks([2])


def test_feed_loader_resumes_after_crash(spark, inbox, odd_tables, location):
    job = FeedLoader(ParquetWarehouse(spark, location, period="month"))
    chunks_by_table = {
        "price_payloads": split_into_thirds(odd_tables, "price_payloads")
    }
    result = run_with_crash_and_restart(lambda: job, inbox, chunks_by_table)
    assert_matches_sql(result, price_streams.STREAM_FEED_TO_WAREHOUSE_SQL, odd_tables)
    assert set(collect_rows(job.rejected.read(), "payload_id").values()) == {1}
    assert set(collect_rows(job.unkeyed.read(), "payload_id", "row_no").values()) == {1}


def test_status_alerts_resume_after_crash(spark, inbox, odd_tables, location):
    chunks_by_table = {
        "staged_prices": split_into_thirds(
            odd_tables, "staged_prices", "run_id", "line_no"
        )
    }
    result = run_with_crash_and_restart(
        lambda: StatusAlertJob(spark, location), inbox, chunks_by_table
    )
    assert_matches_sql(result, price_streams.STREAM_STATUS_ALERTS_SQL, odd_tables)


def test_remainder_of_run_split_across_batches_raises_no_alert(spark, inbox, location):
    late_first_line = make_staged_line(2, 2, price_date=day(-1), color="yellow")
    add_input_file(
        inbox.folder,
        "staged_prices",
        [make_staged_line(1, color="red"), late_first_line],
    )
    on_time_second_line = make_staged_line(2, 3, price_date=day(1))
    add_input_file(
        inbox.folder,
        "staged_prices",
        [on_time_second_line, make_staged_line(3, color="yellow")],
    )
    alerts = StatusAlertJob(spark, location).run(
        inbox.stream("staged_prices", files_per_batch=1)
    )
    assert collect_rows(alerts, "run_id", "old_status", "new_status") == Counter(
        [(1, "Aman", "Intervensi"), (3, "Intervensi", "Waspada")]
    )


def test_quotes_awaiting_ceiling_stay_buffered_across_restart(
    spark, inbox, odd_tables, location
):
    job = QuoteBreachJob(spark, location)
    chunks_by_table = {
        "market_quotes": split_into_thirds(odd_tables, "market_quotes"),
        "staged_prices": split_into_thirds(
            odd_tables, "staged_prices", "run_id", "line_no"
        ),
    }
    result = run_with_crash_and_restart(lambda: job, inbox, chunks_by_table)
    assert_matches_sql(result, price_streams.STREAM_QUOTE_BREACHES_SQL, odd_tables)
    join_keys = ["price_date", "area_id", "commodity_id"]
    assert job.waiting.read().join(job.ceilings.read(), join_keys).isEmpty()


def corrupt_parquet_data(file):
    """Corrupt a Parquet file's data so that scanning it fails, leaving the footer intact."""
    data = file.read_bytes()
    footer_size = pq.read_metadata(file).serialized_size + 8
    file.write_bytes(
        data[:4].ljust(len(data) - footer_size, b"\xff") + data[-footer_size:]
    )
    file.with_name(f".{file.name}.crc").unlink()


def make_order_records(count):
    orders = [
        make_order(
            f"o{n}", MIDNIGHT_EPOCH_SECONDS + n % 4 * 86_400, customer_id=n, price=count
        )
        for n in range(count)
    ]
    return [make_topic_record(100 * count + n, order) for n, order in enumerate(orders)]


def make_series_lines(count):
    return [make_staged_line(100 - count, n, commodity_id=n) for n in range(count)]


@pytest.mark.parametrize(
    "job, source, rows, state, most",
    [
        (StatusAlertJob, "staged_prices", make_series_lines, "remembered_ratings", 1),
    ],
)
def test_single_row_batch_avoids_full_state_scan_and_rewrite(
    spark, inbox, location, job, source, rows, state, most
):
    add_input_file(inbox.folder, source, rows(40))
    job(spark, location).run(inbox.stream(source))
    existing_files = list_data_files(f"{location}/{state}")
    key = "commodity_id" if job is StatusAlertJob else "customer_id"
    unrelated_files = [
        file for file in existing_files if 0 not in pq.read_table(file)[key].to_pylist()
    ]
    for file in unrelated_files:
        corrupt_parquet_data(file)
    add_input_file(inbox.folder, source, rows(1))
    job(spark, location).run(inbox.stream(source))
    (new_file,) = list_data_files(f"{location}/{state}") - existing_files
    assert len(unrelated_files) >= 3 and pq.read_metadata(new_file).num_rows == most


def test_from_kafka_converts_rows_to_topic_records(spark):
    kafka_df = spark.sql(
        "SELECT 1 AS partition, 5L AS offset, timestamp_millis(1710037800250) AS timestamp, "
        "X'7B7D' AS value"
    )
    assert from_kafka(kafka_df).toArrow().to_pylist() == [
        {
            "topic_partition": 1,
            "topic_offset": 5,
            "appended_at": datetime(2024, 3, 10, 2, 30, 0, 250_000),
            "message": b"{}",
        }
    ]
