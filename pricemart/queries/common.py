"""Input helpers and SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators.current import current_prices
from pricemart.schemas import Extracts
from pricemart.sources.inputs import InputReader
from pricemart.sources.warehouse import ParquetWarehouse
from pricemart.workspace import make_unique_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return InputReader(spark, folder).read(name)


def read_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged prices and return the latest record per day, area and commodity."""
    return current_prices(table(spark, folder, "staged_prices"))


def read_staged_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read the staged prices, provinces, commodities and status legend."""
    names = ["staged_prices", "provinces", "commodities", "status_legend"]
    return Extracts(*[table(spark, folder, name) for name in names])


def create_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse in the shared folder, partitioned by month for full-history loads."""
    return ParquetWarehouse(spark, make_unique_path(spark, "warehouse"), period="month")


CEILING_EXPR = """CASE WHEN regexp_full_match(ceiling_text, '[0-9]+|[0-9]{1,3}([.][0-9]{3})+')
    THEN try_cast(replace(ceiling_text, '.', '') AS INT) END"""
STATUS_ID_EXPR = (
    "CASE color WHEN 'green' THEN 1 WHEN 'yellow' THEN 2 WHEN 'red' THEN 3 ELSE 0 END"
)
STATUS_EXPR = """CASE color WHEN 'green' THEN 'Aman' WHEN 'yellow' THEN 'Waspada'
    WHEN 'red' THEN 'Intervensi' ELSE 'tidak diketahui' END"""
DATE_ID_EXPR = "strftime(price_date, '%Y%m%d')::INT"

# Common table expressions over the staged prices, each building on the one before.
CLEANED_CTE = f"""cleaned AS (
    SELECT *, {CEILING_EXPR} AS ceiling_price, {STATUS_ID_EXPR} AS status_id, {STATUS_EXPR} AS status,
           {DATE_ID_EXPR} AS date_id
    FROM staged_prices)"""
CURRENT_PRICES_CTE = f"""{CLEANED_CTE},
keyed AS (
    FROM cleaned WHERE price_date IS NOT NULL AND area_id IS NOT NULL AND commodity_id IS NOT NULL),
latest AS (
    FROM keyed QUALIFY row_number() OVER (
        PARTITION BY price_date, area_id, commodity_id ORDER BY run_id DESC, line_no) = 1),
priced AS (FROM latest WHERE avg_price > 0),
provincial AS (FROM priced JOIN provinces USING (area_id))"""
LOG_RETURNS_CTE = f"""{CURRENT_PRICES_CTE},
moves AS (
    SELECT t.*, ln(t.avg_price / y.avg_price) AS move
    FROM provincial t JOIN provincial y USING (area_id, commodity_id)
    WHERE y.price_date = t.price_date - 1 AND t.avg_price / y.avg_price BETWEEN 0.5 AND 2)"""
SERIES_WINDOW = "series AS (PARTITION BY area_id, commodity_id ORDER BY price_date)"

AREAS_CTE = """aggregates(area_id, area_name) AS (
    VALUES (1006, 'Nasional'), (1007, 'Zona 1'), (1008, 'Zona 2'), (1009, 'Zona 3')),
areas AS (
    SELECT *, 'y' AS is_province FROM provinces ANTI JOIN aggregates USING (area_id)
    UNION ALL SELECT *, NULL, 'n' FROM aggregates)"""
STATUSES_CTE = """labels(status_id, status) AS (
    VALUES (0, 'tidak diketahui'), (1, 'Aman'), (2, 'Waspada'), (3, 'Intervensi')),
statuses AS (
    SELECT status_id, status, min(status_description) AS status_description
    FROM labels LEFT JOIN status_legend
        ON status_id > 0 AND starts_with(status_description, status || ':')
    GROUP BY ALL)"""

# The seven price fields, parsed from the string array ``f``.
PRICE_FIELD_EXPRS = """
    CASE WHEN f[1] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_cast(f[1] AS DATE) END
        AS price_date,
    CASE WHEN f[2] SIMILAR TO '-?[0-9]+' THEN try_cast(f[2] AS BIGINT) END AS area_id,
    CASE WHEN f[3] SIMILAR TO '-?[0-9]+' THEN try_cast(f[3] AS BIGINT) END AS commodity_id,
    CASE WHEN f[4] SIMILAR TO '-?[0-9]+' THEN try_cast(f[4] AS INT) END AS avg_price,
    f[5] AS ceiling_text, try_cast(f[6] AS DOUBLE) AS disparity_pct, f[7] AS color"""

JSON_OBJECT_EXPR = (
    "CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END"
)
RESPONSES_CTE = f"""responses AS (
    SELECT *, doc->'$.request_data.setting_harga' AS settings, doc->'$.detail' AS detail,
           coalesce(json_array_length(doc, '$.data'), 0)::INT AS province_count,
           coalesce(json_array_length(settings), 0)::INT AS setting_count,
           coalesce(json_array_length(doc, '$.detail.zona'), 0)::INT AS zone_count
    FROM (SELECT *, {JSON_OBJECT_EXPR} AS doc FROM price_payloads))"""
# All observations from responses that contain prices, before zone validation.
OBSERVATIONS_CTE = f"""{RESPONSES_CTE},
items AS (
    SELECT *, 'province' AS area_level, unnest(range(province_count)) AS i FROM responses
    UNION ALL SELECT *, 'zone', unnest(range(zone_count)) FROM responses
    UNION ALL SELECT *, 'nation', 0 FROM responses),
leaves AS (
    SELECT *, CASE area_level WHEN 'zone' THEN settings->i ELSE settings->'$[#-1]' END AS setting,
        doc->>'$.data[0].date' AS first_date,
        CASE area_level
            WHEN 'province' THEN json_extract_string(doc->'data'->i, ['date', 'province_id',
                'commodity_id', 'rata_rata_geometrik', 'hpp_hap', 'hpp_hap_percentage',
                'map_color'])
            WHEN 'zone' THEN [first_date, (1007 + i)::TEXT, setting->>'komoditas_id',
                detail->'zona'->i->>'rata_rata', setting->>'harga_provinsi',
                detail->'zona'->i->>'hpp_hap_percentage', detail->'zona'->i->>'hpp_hap_color_gap']
            ELSE [first_date, '1006', setting->>'komoditas_id', detail->>'hargaratarata',
                detail->>'hpp_hap', detail->>'hpp_hap_percentage', detail->>'map_color']
        END AS f
    FROM items WHERE province_count > 0 AND json_type(detail) = 'OBJECT'),
observations AS (
    SELECT * EXCLUDE commodity_id, (i + 1)::INT AS item_no, {PRICE_FIELD_EXPRS} FROM leaves),
aligned AS (FROM observations WHERE setting_count = zone_count + 1)"""
