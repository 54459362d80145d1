"""Tests for WARC round trips, record skipping and predicate pushdown, using synthetic pages."""

import gzip
import io
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha1
from random import Random

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricemart.llm.warc.pages import read_archive_inventory, archive_pages
from pricemart.llm.warc.records import (
    CorruptArchiveError,
    encode_record,
    gzip_member,
    read_records,
)
from pricemart.llm.warc.source import WarcReader, read_warc, write_warc
from tests.llm.support import documents
from tests.support import make_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
RANDOM_BYTES = Random(1).randbytes(200_000)
NESTED_RECORD = encode_record([("WARC-Type", "response")], b"a record inside a payload")
BLOCKS = [b"", RANDOM_BYTES, NESTED_RECORD, b"\r\n\r\n"]
RECORDS = [
    encode_record([("WARC-Type", f"kind{n}")], block) for n, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with skip lengths": b"".join(gzip_member(record, 3) for record in RECORDS),
    "ordinary members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def parse_records(data):
    return read_records(io.BufferedReader(io.BytesIO(data)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_blocks_round_trip_with_and_without_skipped_records(layout):
    for selected_indices in [{0, 1, 2, 3}, {0, 2}, {3}]:
        records = enumerate(parse_records(LAYOUTS[layout]))
        actual_blocks = {
            n: record.read_rest() for n, record in records if n in selected_indices
        }
        assert actual_blocks == {n: BLOCKS[n] for n in selected_indices}


def test_members_with_skip_lengths_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["members with skip lengths"]) == LAYOUTS["plain"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises(layout):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(LAYOUTS[layout][:100_000]))
    with pytest.raises(CorruptArchiveError):
        [record.read_rest() for record in parse_records(LAYOUTS[layout][:100_000])]


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    # The middle of the large payload is deliberately corrupted.
    data = bytearray(LAYOUTS["members with skip lengths"])
    data[50_000:150_000] = bytes(100_000)
    (tmp_path / "a.warc.gz").write_bytes(data)
    reader = WarcReader(
        str(tmp_path), StructType.fromDDL("record_type string, payload binary"), 1
    )
    payload_filter = datasource.IsNotNull(("payload",))
    residual_filters = reader.pushFilters(
        [datasource.EqualTo(("record_type",), "kind2"), payload_filter]
    )
    assert list(residual_filters) == [payload_filter]
    (batch,) = reader.read(*reader.partitions())
    assert batch.to_pylist() == [{"record_type": "kind2", "payload": NESTED_RECORD}]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("with space")
    records_df = make_df(
        spark, "kind string, block binary", zip(["a", "ab", "b", None], BLOCKS)
    )
    headers = F.create_map(F.lit("WARC-Type"), "kind")
    write_warc(
        records_df.withColumn("headers", headers),
        str(archive_dir),
        gzip_level=0,
        file_bytes=1,
    )
    (archive_dir / "left-by-a-lost-task").write_bytes(RECORDS[0])
    return str(archive_dir)


def test_files_are_packed_into_partitions_by_size(spark, archive):
    reader = WarcReader(archive, StructType.fromDDL("record_type string"), 4)
    assert [len(partition.value) for partition in reader.partitions()] == [1, 3]


@pytest.mark.parametrize(
    "condition, kinds",
    [
        ("record_type <> 'a' AND content_length < 1000", ["b"]),
        ("record_type LIKE 'a%' AND record_type IN ('ab', 'b')", ["ab"]),
        ("NOT record_type <=> 'a'", ["ab", "b", None]),
    ],
)
def test_pushed_filters_follow_sql_semantics(spark, archive, capsys, condition, kinds):
    records_df = read_warc(spark, archive, where=condition)
    assert collect_rows(records_df, "record_type") == Counter(
        (record_type,) for record_type in kinds
    )
    records_df.explain()
    assert re.findall("Filter (.*)", capsys.readouterr().out) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]


def test_filters_do_not_leak_between_scans(spark, archive):
    records_df = read_warc(spark, archive)
    assert records_df.filter("record_type = 'a'").union(records_df).count() == 5


def test_reads_archive_from_another_thread(spark, archive):
    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(read_warc, spark, archive).result().count() == 4


def test_deduplicates_large_payloads(spark, location):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>long</p>" * 300_000
    cases = [
        (1, "http://a.invalid/\r\nWARC-Type: forged", large_html, 7),
        (None, "http://a.invalid/ é", large_html, 7),
        (7, None, large_html, None),
        (7, None, large_html, None),
        (2, "", small_html, None),
        (3, "", small_html, None),
        (4, "", None, None),
        (5, "", huge_html, None),
        (6, "", NESTED_RECORD.decode(), None),
    ]
    archive_pages(
        documents(spark, [case[:3] for case in cases], PAGES_SCHEMA), location
    )
    payloads = [(html or "").encode() for _, _, html, _ in cases]
    assert collect_rows(read_archive_inventory(spark, location)) == Counter(
        (
            page_id,
            len(data),
            sha1(data).hexdigest(),
            "revisit" if refers_to_id else "response",
            refers_to_id,
        )
        for (page_id, _, _, refers_to_id), data in zip(cases, payloads)
    )
    records = read_warc(spark, location).collect()
    payloads_by_id = {row.record_id: row.payload for row in records}
    revisits = [
        (row.payload, payloads_by_id[row.refers_to]) for row in records if row.refers_to
    ]
    assert revisits == [(b"", large_html.encode())] * 2 and {
        row.http_status for row in records
    } == {200}


def test_empty_input_produces_empty_archive(spark, location):
    archive_pages(documents(spark, [], PAGES_SCHEMA), location)
    assert read_archive_inventory(spark, location).collect() == []
