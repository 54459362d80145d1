"""Queries that parse stored API responses and CSV lines into prices and dimension members."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators import drift, listings, margins, payloads, requests
from pricemart.plans import dimensions, responses, screening
from pricemart.queries.common import (
    CURRENT_PRICES_CTE,
    JSON_OBJECT_EXPR,
    OBSERVATIONS_CTE,
    PRICE_FIELD_EXPRS,
    RESPONSES_CTE,
    read_current_prices,
    table,
)
from pricemart.sources.csv_files import read_extracts
from pricemart.workspace import make_unique_path


def stage_feed_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four CSV extracts in legacy mode and read the price extract back."""
    staging_path = make_unique_path(spark, "staging")
    responses.stage_extracts(spark, folder, staging_path, legacy=True)
    return read_extracts(spark, staging_path).prices


STAGE_FEED_EXTRACTS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT price_date,
       if(area_level = 'province', area_id, try_cast(setting->>'id' AS BIGINT)) AS area_id,
       commodity_id, avg_price, nullif(ceiling_text, '') AS ceiling_text, disparity_pct,
       nullif(color, '') AS color
FROM observations
WHERE price_level_id = 3 AND setting_count >= 4 AND zone_count >= 3
  AND (area_level <> 'zone' OR item_no <= 3)
"""


def validate_price_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each stored response and quarantine those that cannot be loaded."""
    payloads_df = table(spark, folder, "price_payloads")
    return screening.screen_payloads(payloads_df, make_unique_path(spark, "screening"))


VALIDATE_PRICE_PAYLOADS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT payload_id,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN doc IS NULL THEN 'not_json'
            WHEN province_count = 0 THEN 'no_data'
            WHEN setting_count = 0 THEN 'no_settings'
            WHEN json_type(detail) IS DISTINCT FROM 'OBJECT' THEN 'no_detail'
            WHEN setting_count <> zone_count + 1 THEN 'misaligned'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', province_count, NULL) AS province_rows,
       if(verdict = 'ok', zone_count, NULL) AS zone_rows
FROM responses
"""


def feed_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of usable feed responses per day and price level."""
    payload_summaries_df = payloads.outline_payloads(
        table(spark, folder, "price_payloads")
    )
    return payloads.feed_availability(payload_summaries_df)


FEED_AVAILABILITY_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, price_level_id, count(*) AS responses,
       count(*) FILTER (verdict = 'no_body') AS unanswered,
       count(*) FILTER (verdict = 'not_json') AS unreadable,
       count(*) FILTER (verdict = 'no_data') AS without_prices,
       count(*) FILTER (verdict <> 'ok') - unanswered - unreadable - without_prices AS incomplete,
       count(province_rows) / count(*) AS usable_share
FROM price_payloads JOIN ({VALIDATE_PRICE_PAYLOADS_SQL}) USING (payload_id) GROUP BY 1, 2
"""


def flatten_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all price levels into province, zone and national rows with payload lineage."""
    parsed_df = payloads.parse_payloads(table(spark, folder, "price_payloads"))
    return payloads.flatten_prices(parsed_df).drop("fetched_at", "row_no")


FLATTEN_PRICE_LEVELS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT payload_id, area_level, item_no, price_level_id, price_date, area_id, commodity_id,
       avg_price, ceiling_text, disparity_pct, color
FROM aligned
"""


def extract_status_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the distinct legend descriptions for each status and flag the current one."""
    payload_summaries_df = payloads.outline_payloads(
        table(spark, folder, "price_payloads")
    )
    return payloads.legend_wordings(payload_summaries_df)


EXTRACT_STATUS_LEGEND_SQL = f"""
WITH {RESPONSES_CTE},
entries AS (
    SELECT fetched_at, unnest([1, 2, 3]) AS status_id,
           unnest(['Aman', 'Waspada', 'Intervensi']) AS status,
           unnest(json_extract_string(detail->'status',
               ['status_aman', 'status_waspada', 'status_intervensi'])) AS status_description
    FROM responses)
SELECT status_id, status, status_description, count(*) AS payload_count,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       row_number() OVER (PARTITION BY status_id ORDER BY max(fetched_at) DESC, status_description)
           = 1 AS is_current
FROM entries WHERE status_description IS NOT NULL
GROUP BY status_id, status, status_description
"""


def trade_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of the last known retail price to each non-retail price."""
    return margins.trade_margins(
        margins.prices_by_level(table(spark, folder, "price_payloads"))
    )


TRADE_MARGINS_SQL = f"""
WITH {RESPONSES_CTE},
items AS (SELECT * EXCLUDE commodity_id, unnest(range(province_count)) AS i FROM responses),
typed AS (
    SELECT *, json_extract_string(
        doc->'data'->i, ['date', 'province_id', 'commodity_id', 'rata_rata_geometrik']) AS f,
        {PRICE_FIELD_EXPRS}
    FROM items),
kept AS (
    FROM typed
    WHERE avg_price > 0
      AND price_date IS NOT NULL AND area_id IS NOT NULL AND commodity_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY price_level_id, commodity_id, area_id, price_date
        ORDER BY fetched_at DESC, payload_id DESC, i) = 1)
SELECT o.price_level_id, o.commodity_id, o.area_id, o.price_date, o.avg_price AS level_price,
       max(r.price_date) AS retail_date, arg_max(r.avg_price, r.price_date) AS retail_price,
       retail_price / level_price AS margin_ratio
FROM kept o LEFT JOIN kept r ON r.commodity_id = o.commodity_id AND r.area_id = o.area_id
    AND r.price_level_id = 3 AND o.price_date - r.price_date BETWEEN 0 AND 7
WHERE o.price_level_id <> 3 GROUP BY 1, 2, 3, 4, 5
"""


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift by listing every JSON path and value type seen in the feed."""
    return drift.profile_schema_drift(table(spark, folder, "price_payloads"))


PAYLOAD_SCHEMA_DRIFT_SQL = rf"""
WITH {RESPONSES_CTE}
SELECT regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS json_path,
       CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type,
       count(*) AS value_count, count(DISTINCT payload_id) AS payload_count,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT payload_id, fetched_at, doc FROM responses), json_tree(doc) AS node
WHERE node.fullkey <> '$'
GROUP BY ALL
"""


def plan_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests needed to backfill gaps in the stored history."""
    return requests.build_backfill_requests(
        table(spark, folder, "price_payloads")
    ).drop("price_level_id")


PLAN_BACKFILL_REQUESTS_SQL = f"""
WITH {RESPONSES_CTE},
considered AS (
    SELECT *, try_strptime(period_date, '%d/%m/%Y')::DATE AS price_date FROM responses
    WHERE price_level_id = 3 AND strftime(price_date, '%d/%m/%Y') = period_date),
expected AS (
    SELECT commodity_id, unnest(generate_series(
        min(price_date), (SELECT max(price_date) FROM considered), INTERVAL 1 DAY))::DATE
        AS price_date
    FROM considered GROUP BY commodity_id)
SELECT commodity_id, price_date, strftime(price_date, '%d/%m/%Y') AS period_date,
       count(payload_id) AS attempts, max(fetched_at) AS last_attempt_at
FROM expected LEFT JOIN considered USING (commodity_id, price_date)
GROUP BY commodity_id, price_date HAVING coalesce(max(province_count), 0) = 0
"""


def scan_price_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV lines permissively, flagging and quarantining malformed ones."""
    lines_df = table(spark, folder, "price_file_lines")
    return screening.screen_price_lines(lines_df, make_unique_path(spark, "screening"))


SCAN_PRICE_CSV_SQL = f"""
WITH split AS (
    SELECT file_id, list_transform(regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(trim(field, '"'), '')) AS f
    FROM price_file_lines WHERE line_no > 1 AND trim(line_text) <> '')
SELECT file_id, {PRICE_FIELD_EXPRS},
       len(f) <> 7 OR list_count(f) > list_count([price_date::TEXT, area_id::TEXT,
           commodity_id::TEXT, avg_price::TEXT, ceiling_text, disparity_pct::TEXT, color])
           AS is_malformed
FROM split
"""

LISTING_ENTRIES_CTE = f"""elements AS (
    SELECT *, unnest(range(json_array_length(doc, '$.data')::INT)) AS i
    FROM (SELECT *, {JSON_OBJECT_EXPR} AS doc FROM metadata_payloads)
    WHERE endpoint IN ('provinces', 'commodities')),
entries AS (
    SELECT endpoint, fetched_at, listing_id, i, doc->'data'->i AS entry,
           try_cast(entry->>'id' AS BIGINT) AS member_id, entry->>'nama' AS member_name,
           entry->>if(endpoint = 'provinces', 'is_produsen', 'secctor_id_desc') AS member_attribute
    FROM elements WHERE (entry->>'id') SIMILAR TO '-?[0-9]+' AND member_id IS NOT NULL),
listed AS (
    FROM entries QUALIFY row_number() OVER (
        PARTITION BY endpoint, member_id ORDER BY fetched_at DESC, listing_id DESC, i DESC) = 1)"""


def _extract_listing_members(
    spark: SparkSession, folder: str, endpoint: str
) -> DataFrame:
    entries_df = listings.listing_entries(table(spark, folder, "metadata_payloads"))
    members_df = listings.members_of(listings.latest_members(entries_df), endpoint)
    return members_df.select(listings.ENDPOINT_COLUMNS[endpoint])


def extract_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest listing record for each province."""
    return _extract_listing_members(spark, folder, "provinces")


EXTRACT_PROVINCES_SQL = f"""
WITH {LISTING_ENTRIES_CTE}
SELECT member_id AS area_id, member_name AS area_name, member_attribute AS is_producer
FROM listed WHERE endpoint = 'provinces'
"""


def extract_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest listing record for each commodity."""
    return _extract_listing_members(spark, folder, "commodities")


EXTRACT_COMMODITIES_SQL = f"""
WITH {LISTING_ENTRIES_CTE}
SELECT member_id AS commodity_id, member_name AS commodity_name, member_attribute AS sector_name
FROM listed WHERE endpoint = 'commodities'
"""


def upsert_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the dimensions from the staged provinces and commodities, then upsert all listings."""
    store = dimensions.DimensionStore(spark, make_unique_path(spark, "members"))
    store.seed(table(spark, folder, "provinces"), table(spark, folder, "commodities"))
    return store.merge(table(spark, folder, "metadata_payloads"))


UPSERT_DIMENSIONS_SQL = f"""
WITH {LISTING_ENTRIES_CTE},
seeds(endpoint, member_id, seed_name, seed_attribute, seeded) AS (
    SELECT 'provinces', *, true FROM provinces UNION SELECT 'commodities', *, true FROM commodities)
SELECT endpoint, member_id, member_name, member_attribute,
       CASE WHEN seeded IS NULL THEN 'inserted'
            WHEN member_name IS DISTINCT FROM seed_name
                OR member_attribute IS DISTINCT FROM seed_attribute THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM listed LEFT JOIN seeds USING (endpoint, member_id)
UNION ALL
SELECT endpoint, member_id, seed_name, seed_attribute, 'unchanged'
FROM seeds ANTI JOIN listed USING (endpoint, member_id)
"""


def commodity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the SCD Type 2 history of each commodity's name and sector."""
    metadata_df = table(spark, folder, "metadata_payloads")
    return dimensions.rebuild_commodity_history(
        metadata_df, make_unique_path(spark, "members")
    )


COMMODITY_HISTORY_SQL = f"""
WITH {LISTING_ENTRIES_CTE},
sightings AS (
    SELECT *, [member_name, member_attribute] AS labels FROM entries WHERE endpoint = 'commodities'
    QUALIFY row_number() OVER (
        PARTITION BY member_id, fetched_at ORDER BY listing_id DESC, i DESC) = 1),
versions AS (
    FROM sightings
    QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY member_id ORDER BY fetched_at))
SELECT member_id AS commodity_id, (row_number() OVER history)::INT AS version_no,
       member_name AS commodity_name, member_attribute AS sector_name, fetched_at AS valid_from,
       lead(fetched_at) OVER history AS valid_to
FROM versions WINDOW history AS (PARTITION BY member_id ORDER BY fetched_at)
"""


def prices_under_historic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join each current price to its commodity's name and sector as of the price date."""
    prices_df = read_current_prices(spark, folder).select(
        "price_date", "area_id", "commodity_id", "avg_price"
    )
    return listings.with_labels_of_the_day(prices_df, commodity_history(spark, folder))


PRICES_UNDER_HISTORIC_LABELS_SQL = f"""
WITH {CURRENT_PRICES_CTE}
SELECT price_date, area_id, latest.commodity_id, avg_price, version_no, commodity_name, sector_name
FROM latest LEFT JOIN ({COMMODITY_HISTORY_SQL}) AS history
    ON history.commodity_id = latest.commodity_id
    AND (version_no = 1 OR valid_from < price_date + 1)
QUALIFY row_number() OVER (
    PARTITION BY price_date, area_id, latest.commodity_id ORDER BY version_no DESC) = 1
"""
