"""Sync the province and commodity dimensions with the feed's listings."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pricemart.operators.listings import (
    ENDPOINT_COLUMNS,
    as_members,
    commodity_history,
    latest_members,
    listing_entries,
    member_changes,
    members_of,
    rejected_entries,
)
from pricemart.plans.quarantine import Quarantine
from pricemart.schemas import INPUT_SCHEMAS
from pricemart.sources.literals import create_empty_dataframe
from pricemart.sources.tables import PartitionedTable, Partitioning, Table
from pricemart.workspace import materialize, run_concurrently

LAST_ENTRY_SCHEMA = "fetched_at timestamp_ntz, listing_id bigint, entry_no int"
COMMODITY_VERSIONS_SCHEMA = (
    "commodity_id bigint, version_no int, commodity_name string, sector_name string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


class DimensionStore:
    """Manages the ``provinces`` and ``commodities`` tables under ``location``.

    Each member records the listing entry that last updated it, so merges are idempotent and an
    older listing merged out of order never overwrites newer values.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 1):
        self.spark = spark
        self.quarantine = Quarantine(spark, location)
        self.tables = {
            endpoint: PartitionedTable(
                spark,
                f"{location}/{endpoint}",
                f"{INPUT_SCHEMAS[endpoint]}, {LAST_ENTRY_SCHEMA}",
                Partitioning.by_hash(key, buckets),
            )
            for endpoint, (key, _, _) in ENDPOINT_COLUMNS.items()
        }

    def read(self) -> DataFrame:
        """Return the members of both dimensions in one DataFrame."""
        dimensions = [
            as_members(table.read(), endpoint)
            for endpoint, table in self.tables.items()
        ]
        return reduce(DataFrame.unionByName, dimensions)

    def seed(self, provinces: DataFrame, commodities: DataFrame) -> None:
        """Insert initial members, which any listing overrides. Existing members are unchanged."""
        run_concurrently(
            self.spark,
            partial(self._seed, "provinces", provinces),
            partial(self._seed, "commodities", commodities),
        )

    def merge(self, listings: DataFrame) -> DataFrame:
        """Upsert members from ``listings`` and return all members with their ``change_kind``."""
        for table in self.tables.values():
            table.recover()
        previous_members, entries = run_concurrently(
            self.spark,
            lambda: materialize(self.read(), "members-before"),
            lambda: materialize(listing_entries(listings), "listing-entries"),
        )
        run_concurrently(
            self.spark,
            partial(self.quarantine.add, "listing_entries", rejected_entries(entries)),
            *[partial(self._merge, endpoint, entries) for endpoint in self.tables],
        )
        return member_changes(previous_members, self.read())

    def _seed(self, endpoint: str, members: DataFrame) -> None:
        table = self.tables[endpoint]
        seed_rows = create_empty_dataframe(self.spark, table.schema).unionByName(
            members.distinct(), True
        )
        table.insert_missing(seed_rows, ENDPOINT_COLUMNS[endpoint][:1])

    def _merge(self, endpoint: str, entries: DataFrame) -> None:
        self.tables[endpoint].merge(
            members_of(entries.dropna(subset="member_id"), endpoint),
            lambda df: members_of(latest_members(as_members(df, endpoint)), endpoint),
        )


def rebuild_commodity_history(listings: DataFrame, location: str) -> DataFrame:
    """Rebuild the SCD Type 2 commodity dimension from all listings and return it."""
    table = Table(
        listings.sparkSession,
        f"{location}/dim_commodity_history",
        COMMODITY_VERSIONS_SCHEMA,
    )
    table.overwrite(commodity_history(listing_entries(listings)))
    return table.read()
