"""Streaming price jobs. Late and revised prices can arrive with unbounded delay, so these jobs
use no watermark and persist their state in their own tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricemart.functions.ceilings import ceiling_price
from pricemart.functions.dates import date_key
from pricemart.functions.status import classify_price, status_label
from pricemart.operators.current import (
    PRICE_KEY,
    SERIES_KEY,
    STAGED_LINE_KEY,
    has_key,
    run_precedence,
)
from pricemart.operators.ordering import keep_top_n_per_key, keep_max_per_key
from pricemart.operators.payloads import (
    RETAIL_LEVEL,
    at_level,
    flatten_prices,
    parse_payloads,
    rejected_payloads,
)
from pricemart.operators.revisions import track_status_changes, build_status_alerts
from pricemart.operators.star import FACT_KEY, dim_date, fact_daily_price
from pricemart.schemas import (
    PAYLOAD_LINEAGE,
    PRICE_EXTRACT_SCHEMA,
    PRICE_PAYLOADS_SCHEMA,
)
from pricemart.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    Partitioning,
)
from pricemart.sources.warehouse import ParquetWarehouse
from pricemart.spreading import spread, repartition_for_grouping, estimate_task_count
from pricemart.streaming.job import StreamJob
from pricemart.workspace import cached, run_concurrently

KEY_SCHEMA = "price_date date, area_id bigint, commodity_id bigint"
QUOTE_SCHEMA = f"quote_id bigint, {KEY_SCHEMA}, market_id bigint, price int"


class FeedLoader(StreamJob):
    """Upserts the latest response's row for each date, area and commodity into the fact table."""

    def __init__(self, warehouse: ParquetWarehouse, price_level: int = RETAIL_LEVEL):
        super().__init__(warehouse.spark, warehouse.location)
        self.warehouse = warehouse
        self.price_level = price_level
        self.fact = warehouse.fact(PAYLOAD_LINEAGE)
        self.rejected = BatchTable(
            self.spark,
            self._path("quarantine/responses"),
            f"{PRICE_PAYLOADS_SCHEMA}, verdict string",
        )
        self.unkeyed = BatchTable(
            self.spark,
            self._path("quarantine/unkeyed_rows"),
            f"payload_id bigint, row_no int, {PRICE_EXTRACT_SCHEMA}",
        )

    def result(self) -> DataFrame:
        """Return the fact table joined to the date dimension."""
        joined = self.fact.read().join(
            self.warehouse.read("dim_date"), "date_id", "left"
        )
        return joined.select(
            *PRICE_KEY, "payload_id", "avg_price", "ceiling_price", "status_id"
        )

    def _writer(self, payloads: DataFrame) -> DataStreamWriter:
        parsed = parse_payloads(at_level(payloads, self.price_level))
        return parsed.writeStream.foreachBatch(self._process)

    def _process(self, parsed: DataFrame, batch_id: int) -> None:
        latest_first = [F.desc("fetched_at"), F.desc("payload_id"), "row_no"]
        with cached(parsed), cached(flatten_prices(parsed)) as prices:
            valid_prices = prices.filter(has_key())
            fact_rows = fact_daily_price(valid_prices, PAYLOAD_LINEAGE)
            partitions = self.fact.partitions_of(fact_rows)
            run_concurrently(
                self.spark,
                lambda: self.rejected.append_once(rejected_payloads(parsed), batch_id),
                lambda: self.unkeyed.append_once(prices.filter(~has_key()), batch_id),
                lambda: self.warehouse.add_members("dim_date", dim_date(valid_prices)),
            )
            self.fact.merge(
                fact_rows,
                lambda fact: keep_top_n_per_key(fact, FACT_KEY, latest_first),
                partitions,
            )


class StatusAlertJob(StreamJob):
    """Records an alert whenever a staged run changes the price status of an area and commodity.

    Runs must arrive in order. For each series, a run that isn't newer than the last one seen is
    treated as a duplicate, which also handles a run split across two micro-batches. Each batch reads
    only the state buckets for its commodities, and writes one state row per series in the batch.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 16):
        super().__init__(spark, location)
        base_schema = (
            "area_id bigint, commodity_id bigint, run_id bigint, price_date date"
        )
        self.alerts = BatchTable(
            spark,
            self._path("alerts"),
            f"{base_schema}, avg_price int, old_status string, new_status string",
        )
        self.remembered = KeyedTable(
            spark,
            self._path("remembered_ratings"),
            f"{base_schema}, status_id int, last_run_id bigint",
            SERIES_KEY,
            lambda state: keep_max_per_key(state, SERIES_KEY, F.col("last_run_id")),
            buckets,
        )

    def result(self) -> DataFrame:
        """Return one row per alert."""
        return self.alerts.read()

    def _writer(self, staged: DataFrame) -> DataStreamWriter:
        projected = staged.select(*STAGED_LINE_KEY, *PRICE_KEY, "avg_price", "color")
        return projected.writeStream.foreachBatch(self._process)

    def _process(self, staged: DataFrame, batch_id: int) -> None:
        self.remembered.changes.recover()
        previous_state = self.remembered.read(
            self.remembered.changes.partitions_of(staged)
        )
        with cached(track_status_changes(staged, previous_state)) as status_updates:
            # Write alerts first: once the state is updated, a replayed batch can't derive them.
            self.alerts.append_once(
                build_status_alerts(status_updates).hint("rebalance"), batch_id
            )
            self.remembered.add(status_updates.filter("NOT is_alert"), batch_id)


class QuoteBreachJob(StreamJob):
    """Joins a stream of quotes to a stream of staged prices, and records quotes above the ceiling.

    A day's ceiling is the first one published, so runs must arrive in order. Quotes are buffered in
    a table until their ceiling arrives and are then evicted; a stream-stream join without a
    watermark would have to keep every quote in state indefinitely.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ceilings = self._by_month("ceilings", f"{KEY_SCHEMA}, ceiling_price int")
        self.waiting = self._by_month("waiting_quotes", QUOTE_SCHEMA)
        self.breaches = self._by_month(
            "breaches", f"{QUOTE_SCHEMA}, ceiling_price int, status string"
        )

    def result(self) -> DataFrame:
        """Return one row per quote above its day's ceiling."""
        return self.breaches.read()

    def _by_month(self, name: str, schema: str) -> PartitionedTable:
        partitioning = Partitioning.by_month(date_key("price_date"))
        return PartitionedTable(self.spark, self._path(name), schema, partitioning)

    def _writer(self, quotes: DataFrame, staged: DataFrame) -> DataStreamWriter:
        priced_quotes = quotes.filter(F.col("price") > 0).select(
            self.waiting.schema.names
        )
        staged_lines = staged.select(*PRICE_KEY, *STAGED_LINE_KEY, "ceiling_text")
        combined = priced_quotes.unionByName(
            staged_lines, allowMissingColumns=True
        ).filter(has_key())
        return combined.writeStream.foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        is_quote = F.col("quote_id").isNotNull()
        filled = batch.fillna(0, STAGED_LINE_KEY)
        valid_rows = filled.withColumn(
            "ceiling_price", ceiling_price(F.col("ceiling_text"))
        ).filter(is_quote | (F.col("ceiling_price") > 0))
        # Staged lines have a null quote_id, so this deduplicates quotes and keeps each day's first ceiling.
        deduplicated = keep_max_per_key(
            valid_rows, [*PRICE_KEY, "quote_id"], run_precedence(latest=False)
        )
        with cached(
            deduplicated.select(*self.waiting.schema.names, "ceiling_price")
        ) as rows:
            months = self.ceilings.partitions_of(rows)
            self.ceilings.insert_missing(
                rows.filter(~is_quote), PRICE_KEY, months, estimate_task_count(rows)
            )
            self._match_quotes(rows.filter(is_quote).drop("ceiling_price"), months)

    def _match_quotes(self, new_quotes: DataFrame, months: set[int]) -> None:
        self.waiting.recover()
        pending_quotes = self.waiting.read(months).unionByName(new_quotes)
        quotes = repartition_for_grouping(pending_quotes, ["quote_id"]).dropDuplicates(
            ["quote_id"]
        )
        ceilings = spread(self.ceilings.read(months), PRICE_KEY)
        price = F.col("price")
        ceiling = F.col("ceiling_price")
        with cached(
            spread(quotes, PRICE_KEY).join(ceilings, PRICE_KEY, "left")
        ) as joined:
            classified = joined.withColumn(
                "status", status_label(classify_price(price, ceiling))
            )
            self.breaches.insert_missing(
                classified.filter(price > ceiling), ["quote_id"], months
            )
            self.waiting.rewrite(months, lambda _: joined.filter(ceiling.isNull()))
