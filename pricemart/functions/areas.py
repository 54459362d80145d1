"""Aggregate areas that span multiple provinces: the nation and its price ceiling zones."""

from pyspark.sql import Column

NATION_ID = 1006
ZONE_IDS = (1007, 1008, 1009)

# Warehouse area ids and names for the nation and the zones.
AGGREGATE_AREAS = {1006: "Nasional", 1007: "Zona 1", 1008: "Zona 2", 1009: "Zona 3"}


def zone_area_id(zone_number: Column) -> Column:
    """Return the area id for a 1-based zone number."""
    return zone_number.cast("bigint") + NATION_ID


def is_aggregate_area(area_id: Column) -> Column:
    """Return whether the id is reserved for the nation or a zone."""
    return area_id.isin(*AGGREGATE_AREAS)
