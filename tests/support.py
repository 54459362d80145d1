"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import json
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pricemart.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
EPOCH = datetime(1970, 1, 1)
NOON = datetime(2024, 3, 1, 12)


def day(offset):
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(int(offset))


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. ``schema`` is an input table name or DDL string."""
    fields = [
        field_ddl.split() for field_ddl in INPUT_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def add_input_file(data_dir, table_name, rows):
    """Add a Parquet file to an input table, with a later modification time than its other files."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:03}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
        file_path,
    )
    os.utime(file_path, (NOON.timestamp() + file_index,) * 2)


def make_staged_line(run_id=1, line_no=2, **values):
    """Build a staged price line, using valid defaults for unspecified columns."""
    defaults = {
        "staged_at": NOON,
        "price_date": day(0),
        "area_id": 1,
        "commodity_id": 7,
        "avg_price": 19000,
        "ceiling_text": "20.000",
        "disparity_pct": -5.0,
        "color": "green",
    }
    return {"run_id": run_id, "line_no": line_no} | defaults | values


def make_staged_df(spark, lines):
    return make_df(spark, "staged_prices", lines)


def write_series(data_dir, prices_by_area, producer_ids=()):
    """Write input tables from daily price lists per area. None marks a day with no valid price.

    Each price comes with noise rows that must not affect results: a superseded version, a
    duplicate, and rows with a null date or commodity. One extra province is listed with no prices.
    """
    lines = []
    for area, prices in prices_by_area.items():
        for day_offset, price in enumerate(prices):
            latest_line = make_staged_line(
                4 * day_offset + 1, area, price_date=day(day_offset), area_id=area
            )
            latest_line["avg_price"] = (
                [None, 0, -1][day_offset % 3] if price is None else int(price)
            )
            lines += [
                latest_line | {"run_id": 4 * day_offset, "avg_price": 77},
                latest_line,
                latest_line,
                latest_line | {"run_id": 4 * day_offset + 2, "price_date": None},
                latest_line | {"run_id": 4 * day_offset + 3, "commodity_id": None},
            ]
    add_input_file(data_dir, "staged_prices", lines)
    provinces = [
        (area, "Province", "y" if area in producer_ids else "n")
        for area in [*prices_by_area, 99]
    ]
    add_input_file(data_dir, "provinces", provinces)
    return str(data_dir)


def make_response(zones=3, settings=None, on="2024-02-29", commodity=7, price=19000):
    """Build a price response with two provinces. The first setting ID collides with a province ID."""

    def make_province_entry(province_id, avg_price, disparity_pct, color):
        return {
            "date": on,
            "province_id": province_id,
            "commodity_id": commodity,
            "rata_rata_geometrik": avg_price,
            "hpp_hap": "20.000",
            "hpp_hap_percentage": disparity_pct,
            "map_color": color,
        }

    zone_settings = [
        {"id": 25 + n, "komoditas_id": commodity, "harga_provinsi": 20000 + 1000 * n}
        for n in range(zones if settings is None else settings)
    ]
    return {
        "data": [
            make_province_entry(1, price, -5.0, "green"),
            make_province_entry(25, 22000, 10.0, "red"),
        ],
        "request_data": {
            "setting_harga": [*zone_settings, {"id": 99, "komoditas_id": commodity}]
        },
        "detail": {
            "hargaratarata": 20500,
            "hpp_hap": "20.000",
            "hpp_hap_percentage": 2.5,
            "map_color": "yellow",
            "zona": [
                {
                    "rata_rata": 20100 + n,
                    "hpp_hap_percentage": 0.5,
                    "hpp_hap_color_gap": "yellow",
                }
                for n in range(zones)
            ],
            "status": {
                "status_aman": "Aman: at or below",
                "status_waspada": "Waspada: up to 5% over",
                "status_intervensi": "Intervensi: more than 5% over",
            },
        },
    }


def payload(payload_id, body, **values):
    body_text = json.dumps(body) if isinstance(body, dict) else body
    request = {"price_level_id": 3, "commodity_id": 7, "period_date": "29/02/2024"}
    return (
        {"payload_id": payload_id, "fetched_at": NOON, "body": body_text}
        | request
        | values
    )


def make_order(order_id="a", ts=1_710_000_000, **values):
    defaults = {"customer_id": 1, "furniture": "Stool", "color": "ash", "price": 100}
    return {"order_id": order_id} | defaults | {"ts": ts} | values


def make_topic_record(offset, message, delay_seconds=10, partition=0):
    """Build a topic record from an order or raw bytes, appended ``delay_seconds`` after event time."""
    is_order = isinstance(message, dict)
    ts = message["ts"] if is_order else make_order()["ts"]
    content = json.dumps(message).encode() if is_order else message
    return partition, offset, EPOCH + timedelta(seconds=ts + delay_seconds), content


def collect_rows(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_values(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def list_data_files(data_dir):
    """Return Parquet part files under ``data_dir``, skipping the ``_``-prefixed paths readers ignore."""
    files = Path(data_dir).rglob("part-*.parquet")
    return {file for file in files if "/_" not in f"/{file.relative_to(data_dir)}"}


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns, types and rows match the SQL result, ignoring row order and float error."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for field, actual_col, expected_col in zip(
        actual.schema, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if field.type == pa.float64():
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


@contextmanager
def override_spark_conf(spark, values):
    """Set Spark session configs for the duration of the block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def measure_row_metrics(spark, action):
    """Run ``action`` and return its total input (``read``) and shuffle write (``shuffled``) records."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    return {
        "read": sum(stage.inputRecords() for stage in stages),
        "shuffled": sum(stage.shuffleWriteRecords() for stage in stages),
    }


class SimulatedCrash(BaseException):
    """Simulates a job crash. Extends BaseException to bypass ``except Exception`` handlers."""
