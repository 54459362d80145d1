"""Explicit schemas for the inputs, feed JSON and warehouse. Schema inference is never used."""

from typing import NamedTuple

from pyspark.sql import DataFrame

PRICE_EXTRACT_SCHEMA = (
    "price_date date, area_id bigint, commodity_id bigint, avg_price int, "
    "ceiling_text string, disparity_pct double, color string"
)
PROVINCES_SCHEMA = "area_id bigint, area_name string, is_producer string"
COMMODITIES_SCHEMA = "commodity_id bigint, commodity_name string, sector_name string"
STATUS_LEGEND_SCHEMA = "status_description string"
STAGED_PRICES_SCHEMA = (
    f"run_id bigint, line_no int, staged_at timestamp_ntz, {PRICE_EXTRACT_SCHEMA}"
)
PRICE_PAYLOADS_SCHEMA = (
    "payload_id bigint, price_level_id int, commodity_id bigint, period_date string, "
    "fetched_at timestamp_ntz, body string"
)
METADATA_PAYLOADS_SCHEMA = (
    "listing_id bigint, endpoint string, fetched_at timestamp_ntz, body string"
)
ORDER_SCHEMA = "order_id string, customer_id bigint, furniture string, color string, price int, ts bigint"
TOPIC_RECORDS_SCHEMA = "topic_partition bigint, topic_offset bigint, appended_at timestamp_ntz, message binary"

INPUT_SCHEMAS = {
    "price_payloads": PRICE_PAYLOADS_SCHEMA,
    "metadata_payloads": METADATA_PAYLOADS_SCHEMA,
    "price_file_lines": "file_id bigint, line_no int, line_text string",
    "staged_prices": STAGED_PRICES_SCHEMA,
    "commodities": COMMODITIES_SCHEMA,
    "provinces": PROVINCES_SCHEMA,
    "province_zones": "area_id bigint, zone_no int",
    "status_legend": STATUS_LEGEND_SCHEMA,
    "market_quotes": (
        "quote_id bigint, price_date date, area_id bigint, commodity_id bigint, "
        "market_id bigint, price int, received_at timestamp_ntz"
    ),
    "furniture_orders": ORDER_SCHEMA,
    "order_messages": TOPIC_RECORDS_SCHEMA,
    "legacy_fact": (
        "load_id bigint, row_no int, id_provinsi bigint, id_komoditas bigint, harga_rata_rata int, "
        "het int, disparitas_het double, id_date bigint, id_status bigint"
    ),
    "legacy_dim_date": "load_id bigint, id_date bigint, date date",
    "legacy_dim_commodity": "id_komoditas bigint, komoditas string, nama_sektor string",
    "legacy_dim_area": "id_provinsi bigint, nama_provinsi string, is_produsen string",
    "legacy_dim_status": "id_status bigint, deskripsi_status string, status string",
}

# Field names match the feed's JSON keys exactly. The feed sometimes quotes numbers, so every
# leaf field is read as a string and cast later.
LEGEND_FIELD_SCHEMA = (
    "status struct<status_aman string, status_waspada string, status_intervensi string>"
)
PRICE_RESPONSE_SCHEMA = f"""
    data array<struct<
        date string, province_id string, commodity_id string, rata_rata_geometrik string,
        hpp_hap string, hpp_hap_percentage string, map_color string>>,
    request_data struct<
        setting_harga array<struct<id string, komoditas_id string, harga_provinsi string>>>,
    detail struct<
        hargaratarata string, hpp_hap string, hpp_hap_percentage string, map_color string,
        zona array<struct<rata_rata string, hpp_hap_percentage string, hpp_hap_color_gap string>>,
        {LEGEND_FIELD_SCHEMA}>
"""
# Only the fields needed for validation and the legend, at half the cost of a full parse.
MINIMAL_RESPONSE_SCHEMA = f"""
    data array<struct<date string>>,
    request_data struct<setting_harga array<struct<id string>>>,
    detail struct<zona array<struct<hpp_hap_color_gap string>>, {LEGEND_FIELD_SCHEMA}>
"""
LISTING_RESPONSE_SCHEMA = "data array<struct<id string, nama string, is_produsen string, secctor_id_desc string>>"

FACT_TABLE = "fact_daily_price"

# Listed in load order, so dimension rows are written before the fact rows that reference them.
WAREHOUSE_SCHEMAS = {
    "dim_date": "date_id int, price_date date, month int, day_of_month int, day_of_week int",
    "dim_commodity": COMMODITIES_SCHEMA,
    "dim_area": f"{PROVINCES_SCHEMA}, is_province string",
    "dim_status": "status_id int, status string, status_description string",
    FACT_TABLE: (
        "area_id bigint, commodity_id bigint, avg_price int, ceiling_price int, "
        "disparity_pct double, date_id int, status_id int"
    ),
}
DIMENSION_KEYS = {
    "dim_date": "date_id",
    "dim_commodity": "commodity_id",
    "dim_area": "area_id",
    "dim_status": "status_id",
}

# Optional lineage columns that a load can add to the fact table to record each row's source.
RUN_LINEAGE = {"run_id": "bigint", "line_no": "int", "staged_at": "timestamp_ntz"}
PAYLOAD_LINEAGE = {
    "payload_id": "bigint",
    "row_no": "int",
    "fetched_at": "timestamp_ntz",
}

# Maximum length of each warehouse string column, in code points.
MAX_TEXT_LENGTHS = {
    "commodity_name": 255,
    "sector_name": 255,
    "area_name": 255,
    "is_producer": 10,
    "is_province": 10,
    "status": 50,
    "status_description": 255,
}


class Star(NamedTuple):
    """The five star schema tables in load order. Field names match the table names."""

    dim_date: DataFrame
    dim_commodity: DataFrame
    dim_area: DataFrame
    dim_status: DataFrame
    fact_daily_price: DataFrame


class Extracts(NamedTuple):
    """The four input extracts used to build the star schema."""

    prices: DataFrame
    provinces: DataFrame
    commodities: DataFrame
    status_legend: DataFrame
