"""Detect changes between extracts: late-arriving prices, price revisions and status changes."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricemart.functions.status import SAFE, UNKNOWN, status_from_color, status_label
from pricemart.operators.current import PRICE_KEY, SERIES_KEY, STAGED_LINE_KEY, has_key
from pricemart.operators.ordering import (
    with_run_block,
    keep_top_n_per_key,
    keep_max_per_key,
)
from pricemart.spreading import (
    split_skewed_keys,
    spread,
    force_repartition,
    repartition_for_grouping,
)
from pricemart.workspace import materialize


def find_price_revisions(staged: DataFrame) -> DataFrame:
    """Return one row per day, area and commodity whose price was revised by a later run.

    A run's version of a price is its first line for that key; comparisons are null-safe.
    Most keys only ever have one price and are filtered out first. The remaining versions are
    aggregated per block of runs, then merged across blocks, counting changes at the boundaries.
    """
    candidate_keys = materialize(
        _find_keys_with_multiple_prices(staged), "disputed-keys"
    )
    versions = _get_first_line_per_run(staged, PRICE_KEY).join(
        candidate_keys, PRICE_KEY, "left_semi"
    )
    blocks = _merge_version_spans(
        with_run_block(versions, PRICE_KEY, staged).select(
            *PRICE_KEY,
            "block",
            F.lit(1).alias("version_count"),
            F.lit(0).alias("revision_count"),
            F.col("run_id").alias("first_run_id"),
            F.col("staged_at").alias("first_staged_at"),
            F.col("avg_price").alias("first_price"),
            F.col("avg_price").alias("last_price"),
            F.lit(None).alias("revised_run_id"),
            F.lit(None).alias("revised_at"),
        ),
        [*PRICE_KEY, "block"],
    )
    revised = _merge_version_spans(blocks, PRICE_KEY).filter(
        F.col("revision_count") > 0
    )
    return revised.select(
        *PRICE_KEY,
        "version_count",
        "revision_count",
        "first_price",
        "last_price",
        "revised_run_id",
        F.datediff(F.col("revised_at").cast("date"), "price_date").alias("delay_days"),
    )


def _find_keys_with_multiple_prices(staged: DataFrame) -> DataFrame:
    is_partly_null = F.count("avg_price").between(1, F.count("*") - 1)
    has_multiple_prices = (F.min("avg_price") < F.max("avg_price")) | is_partly_null
    keys = _group_by_price_key(staged).agg(has_multiple_prices.alias("differ"))
    return keys.filter("differ").select(PRICE_KEY)


def _group_by_price_key(staged: DataFrame) -> GroupedData:
    return repartition_for_grouping(staged.filter(has_key()), PRICE_KEY).groupBy(
        *PRICE_KEY
    )


def _get_first_line_per_run(staged: DataFrame, keys: list[str]) -> DataFrame:
    return keep_max_per_key(staged, [*keys, "run_id"], -F.col("line_no").cast("bigint"))


def _merge_version_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's consecutive version spans; a price change between spans is a revision."""
    window = Window.partitionBy(*keys).orderBy("first_run_id")
    starts_with_revision = F.lag("first_run_id").over(
        window
    ).isNotNull() & ~F.equal_null(F.lag("last_price").over(window), "first_price")
    revised_run_id = F.coalesce(
        "revised_run_id", F.when(F.col("edge"), F.col("first_run_id"))
    )
    revised_at = F.coalesce("revised_at", "first_staged_at")
    return (
        spans.withColumn("edge", starts_with_revision)
        .groupBy(*keys)
        .agg(
            F.sum("version_count").alias("version_count"),
            F.sum(F.col("revision_count") + F.col("edge").cast("int")).alias(
                "revision_count"
            ),
            F.min("first_run_id").alias("first_run_id"),
            F.min_by("first_staged_at", "first_run_id").alias("first_staged_at"),
            F.min_by("first_price", "first_run_id").alias("first_price"),
            F.max_by("last_price", "first_run_id").alias("last_price"),
            F.max(revised_run_id).alias("revised_run_id"),
            F.max_by(revised_at, revised_run_id).alias("revised_at"),
        )
    )


def compute_arrival_delays(staged: DataFrame) -> DataFrame:
    """Compute per-commodity delays from each price date to its first and last staging.

    Shows when a day is complete enough to report, and how long a lookback window loads need.
    """
    delay = F.datediff(F.col("staged_at").cast("date"), "price_date")
    price_delays = _group_by_price_key(staged).agg(
        F.min(delay).alias("first"), F.max(delay).alias("last")
    )
    return price_delays.groupBy("commodity_id").agg(
        F.count("*").alias("price_count"),
        *[
            F.avg((F.col("first") <= days).cast("int")).alias(f"known_after_{days}d")
            for days in (0, 1, 7, 30)
        ],
        F.max("first").alias("longest_wait_days"),
        F.max("last").alias("last_touch_days"),
    )


def track_status_changes(staged: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Process each series' new ratings in run order and return status changes and updated state.

    ``previous_state`` holds the latest rating and ``last_run_id`` of each previously rated series.
    Any other series starts as safe. A rating dated before one from an earlier run is late and
    ignored. In the result, ``is_alert`` marks a change from ``old_status_id``. The other rows are
    the state to persist, one for each series that has new runs.

    The effective rating is the running maximum by date and run. Each series is shuffled once and
    processed in one task, except for skewed series, which are split into blocks of runs.
    """
    state = previous_state.select(
        *SERIES_KEY, "last_run_id", _rating_struct().alias("kept")
    )
    skewed, non_skewed = split_skewed_keys(_filter_rated_lines(staged), SERIES_KEY)
    updates = _track_status_by_series(non_skewed, state).unionByName(
        _track_status_in_blocks(skewed, state)
    )
    return updates.withColumn("is_alert", F.col("old_status_id").isNotNull())


def _track_status_by_series(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Track status per series, reusing one shuffle for deduplication, state join and windows."""
    line_order = [F.asc_nulls_last("line_no")]
    first_lines = keep_top_n_per_key(
        force_repartition(lines, SERIES_KEY), [*SERIES_KEY, "run_id"], line_order
    )
    # As in _get_first_rating_per_run, a run has no rating if all its line numbers are null.
    has_line_no = F.col("line_no").isNotNull()
    ratings = first_lines.withColumns(
        {name: F.when(has_line_no, F.col(name)) for name in ("price_date", "status_id")}
    )
    previous_rating = F.greatest(
        _max_over_preceding_rows(_rating_struct(), SERIES_KEY, "run_id"), "kept"
    )
    next_run_id = F.lead("run_id").over(
        Window.partitionBy(*SERIES_KEY).orderBy("run_id")
    )
    updates = (
        _filter_new_ratings(ratings, state)
        .withColumns({"before": previous_rating, "closes": next_run_id.isNull()})
        .transform(_with_status_changes)
        .filter("changes OR closes")
        .withColumn("closing", F.greatest(_rating_struct(), "before"))
    )
    # The last run of a series emits its state row and may also emit an alert row.
    stack_expr = """stack(2,
        changes, run_id, price_date, avg_price, status_id, old_status_id, NULL,
        closes, closing.run_id, closing.price_date, NULL, closing.status_id, NULL, run_id
    ) AS (wanted, run_id, price_date, avg_price, status_id, old_status_id, last_run_id)"""
    return updates.selectExpr(*SERIES_KEY, stack_expr).filter("wanted").drop("wanted")


def _track_status_in_blocks(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Track status in blocks of runs, so that no task processes a whole series.

    Each block needs only the latest rating from the blocks before it.
    """
    new_ratings = with_run_block(
        _filter_new_ratings(_get_first_rating_per_run(lines), state), SERIES_KEY, lines
    )
    blocks = new_ratings.groupBy(*SERIES_KEY, "block").agg(
        F.max(F.greatest(_rating_struct(), "kept")).alias("closing"),
        F.max("run_id").alias("last_run_id"),
    )
    blocks = spread(blocks, SERIES_KEY)
    prior_blocks_max = _max_over_preceding_rows(
        F.col("closing"), SERIES_KEY, "block"
    ).alias("carried")
    in_block_max = _max_over_preceding_rows(
        _rating_struct(), [*SERIES_KEY, "block"], "run_id"
    )
    alerts = (
        new_ratings.join(
            blocks.select(*SERIES_KEY, "block", prior_blocks_max),
            [*SERIES_KEY, "block"],
        )
        .withColumn("before", F.greatest(in_block_max, "carried", "kept"))
        .transform(_with_status_changes)
        .filter("changes")
        .select(
            *SERIES_KEY,
            "run_id",
            "price_date",
            "avg_price",
            "status_id",
            "old_status_id",
        )
    )
    new_state = (
        blocks.groupBy(*SERIES_KEY)
        .agg(
            F.max("closing").alias("closing"), F.max("last_run_id").alias("last_run_id")
        )
        .select(*SERIES_KEY, "closing.*", "last_run_id")
    )
    return alerts.unionByName(new_state, allowMissingColumns=True)


def _filter_rated_lines(staged: DataFrame) -> DataFrame:
    """Return the lines that have a complete key and a known status colour."""
    rated = staged.filter(has_key()).withColumn(
        "status_id", status_from_color(F.col("color"))
    )
    valid_lines = rated.filter(F.col("status_id") != UNKNOWN)
    return valid_lines.select(
        *SERIES_KEY, *STAGED_LINE_KEY, "price_date", "avg_price", "status_id"
    )


def _get_first_rating_per_run(lines: DataFrame) -> DataFrame:
    """Return the first rated line for each series and run."""
    return _get_first_line_per_run(lines, SERIES_KEY).drop("line_no")


def _rating_struct() -> Column:
    return F.struct("price_date", "run_id", "status_id")


def _filter_new_ratings(ratings: DataFrame, state: DataFrame) -> DataFrame:
    """Return ratings after each series' last processed run, with its stored rating as ``kept``."""
    is_new = F.col("last_run_id").isNull() | (F.col("run_id") > F.col("last_run_id"))
    return ratings.join(state, SERIES_KEY, "left").filter(is_new)


def _with_status_changes(ratings: DataFrame) -> DataFrame:
    """Add the previous status from ``before`` and flag the on-time ratings that change it."""
    is_on_time = F.col("before").isNull() | (
        F.col("price_date") >= F.col("before.price_date")
    )
    with_old_status = ratings.withColumn(
        "old_status_id", F.coalesce("before.status_id", F.lit(SAFE))
    )
    return with_old_status.withColumn(
        "changes", is_on_time & (F.col("status_id") != F.col("old_status_id"))
    )


def _max_over_preceding_rows(value: Column, keys: list[str], order_by: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def build_status_alerts(status_updates: DataFrame) -> DataFrame:
    """Select the alerts from :func:`track_status_changes` output, with old and new labels."""
    return status_updates.filter("is_alert").select(
        *SERIES_KEY,
        "run_id",
        "price_date",
        "avg_price",
        status_label(F.col("old_status_id")).alias("old_status"),
        status_label(F.col("status_id")).alias("new_status"),
    )
