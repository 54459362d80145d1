"""Data quality checks on staged prices: derived values, keys, referential integrity and runs."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.ceilings import disparity_pct
from pricemart.functions.status import (
    ALERT_THRESHOLD_PCT,
    UNKNOWN,
    classify_price,
    status_from_color,
    status_label,
)
from pricemart.operators.current import (
    PRICE_KEY,
    STAGED_LINE_KEY,
    has_key,
    with_ceiling_and_status,
)
from pricemart.operators.star import build_listed_areas
from pricemart.spreading import repartition_for_grouping

# Allow 1.5 units in the last decimal place, as the feed may round ties differently.
DISPARITY_TOLERANCE = 0.015
MAX_UNUSABLE_SHARE = 1 / 3


def check_disparity(staged_df: DataFrame) -> DataFrame:
    """Recompute each staged line's ceiling disparity and compare it with the published value."""
    computed_pct = disparity_pct(F.col("avg_price"), F.col("ceiling_price"))
    comparison_df = _deduplicate_lines(staged_df).select(
        *STAGED_LINE_KEY,
        "avg_price",
        "ceiling_price",
        computed_pct.alias("computed_pct"),
        F.col("disparity_pct").alias("published_pct"),
    )
    difference = F.abs(F.col("computed_pct") - F.col("published_pct"))
    return comparison_df.withColumn("agrees", difference < DISPARITY_TOLERANCE)


def check_ratings(
    staged_df: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Classify each staged line by the feed's legend and compare with its colour-coded status."""
    computed_status = classify_price(
        F.col("avg_price"), F.col("ceiling_price"), threshold_pct
    )
    return _deduplicate_lines(staged_df).select(
        *STAGED_LINE_KEY,
        "avg_price",
        "ceiling_price",
        status_label(computed_status).alias("computed_status"),
        status_label(F.col("status_id")).alias("published_status"),
        (computed_status == F.col("status_id")).alias("agrees"),
    )


def _deduplicate_lines(staged_df: DataFrame) -> DataFrame:
    lines_df = repartition_for_grouping(
        with_ceiling_and_status(staged_df), STAGED_LINE_KEY
    )
    return lines_df.dropDuplicates(STAGED_LINE_KEY)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that contain a null or are duplicated."""
    return _classify_key_violations(
        df.groupBy(*keys).agg(F.count("*").alias("row_count")), keys
    )


def _classify_key_violations(
    key_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    has_null = reduce(lambda a, b: a | b, [F.col(key).isNull() for key in keys])
    violation_type = F.when(has_null, "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    return key_counts_df.withColumn("problem", violation_type).dropna(subset="problem")


def audit_keys(
    staged_df: DataFrame, provinces_df: DataFrame, commodities_df: DataFrame
) -> DataFrame:
    """Report the null and duplicate keys that a plain append would load into the warehouse.

    ``clash_in_run`` distinguishes a key collision within one extract, such as a zone reported
    under a province's id, from a duplicate caused by a rerun.
    """
    per_run_df = staged_df.groupBy(*PRICE_KEY, "run_id").agg(
        F.count("*").alias("rows"), (F.min("line_no") < F.max("line_no")).alias("clash")
    )
    per_key_df = per_run_df.groupBy(*PRICE_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("run_count"),
        F.max("clash").alias("clash_in_run"),
    )
    violations_by_table = {
        "dim_area": find_key_violations(build_listed_areas(provinces_df), ["area_id"]),
        "dim_commodity": find_key_violations(commodities_df, ["commodity_id"]),
        "fact_daily_price": _classify_key_violations(per_key_df, PRICE_KEY),
    }
    return _union_with_label(violations_by_table, "table_name").select(
        "table_name", *PRICE_KEY, "problem", "row_count", "run_count", "clash_in_run"
    )


def audit_references(
    staged_df: DataFrame, provinces_df: DataFrame, commodities_df: DataFrame
) -> DataFrame:
    """Report staged foreign key values, including nulls, that have no matching dimension row.

    Rows are aggregated per value before joining to a dimension, so hot keys can't skew the joins.
    """

    def count_references(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(column).agg(
            F.col(column).cast("string").alias("missing_value"),
            F.count("*").alias("fact_rows"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )

    orphans_by_dimension = {
        "date": count_references(
            staged_df.filter(F.col("price_date").isNull()), "price_date"
        ),
        "area": count_references(staged_df, "area_id").join(
            build_listed_areas(provinces_df), "area_id", "left_anti"
        ),
        "commodity": count_references(staged_df, "commodity_id").join(
            commodities_df, "commodity_id", "left_anti"
        ),
        "status": count_references(
            staged_df.filter(status_from_color(F.col("color")) == UNKNOWN), "color"
        ),
    }
    return _union_with_label(orphans_by_dimension, "dimension").select(
        "dimension", "missing_value", "fact_rows", "first_run_id", "last_run_id"
    )


def _union_with_label(
    dfs_by_label: dict[str, DataFrame], label_column: str
) -> DataFrame:
    labelled_dfs = [
        df.withColumn(label_column, F.lit(label)) for label, df in dfs_by_label.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)


def deduplicate_with_counts(staged_df: DataFrame) -> DataFrame:
    """Deduplicate staged lines, recording each line's occurrence count in ``copies``."""
    partitioned_df = repartition_for_grouping(staged_df, ["run_id"])
    return partitioned_df.groupBy(staged_df.columns).agg(F.count("*").alias("copies"))


def profile_runs(
    lines_df: DataFrame, max_unusable_share: float = MAX_UNUSABLE_SHARE
) -> DataFrame:
    """Count data quality issues per run, passing runs whose unusable share is within the limit.

    ``lines_df`` is the output of :func:`deduplicate_with_counts`. A line is unusable if it lacks
    a complete key or a positive price.
    """

    def is_null_or_non_positive(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)) <= 0

    issue_conditions = {
        "null_keys": ~has_key(),
        "bad_prices": is_null_or_non_positive("avg_price"),
        "bad_ceilings": is_null_or_non_positive("ceiling_price"),
        "unknown_colors": F.col("status_id") == UNKNOWN,
    }
    max_share = Fraction(max_unusable_share).limit_denominator(10**6)
    unusable_count = F.count_if(F.col("null_keys") | F.col("bad_prices"))
    return (
        with_ceiling_and_status(lines_df)
        .withColumns(issue_conditions)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *[F.count_if(issue).alias(issue) for issue in issue_conditions],
            (
                unusable_count * max_share.denominator
                <= F.count("*") * max_share.numerator
            ).alias("passed"),
        )
    )
