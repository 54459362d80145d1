"""Estimate each province's overall price level with the country-product-dummy method.

A log price is modelled as a province effect plus a commodity-day effect. The number of
commodity-day effects grows with the data, but demeaning within each commodity-day eliminates them.
This leaves one normal equation per province, regardless of history length. Spark aggregates the
equations in one pass, and only that small system is solved on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.operators.areas import province_prices
from pricemart.operators.current import COMMODITY_DAY_KEY

TERMS_SCHEMA = "area_id bigint, other_id bigint, coefficient double, deviation double, row_count double"


def province_price_levels(current: DataFrame, provinces: DataFrame) -> DataFrame:
    """Estimate the least-squares price level of every province that has prices.

    Levels have a geometric mean of 1 within each set of provinces connected, directly or
    transitively, by shared commodity-days.
    """
    grouped = (
        province_prices(current, provinces)
        .repartition(*COMMODITY_DAY_KEY)
        .groupBy(*COMMODITY_DAY_KEY)
    )
    reports = grouped.agg(
        F.collect_list(F.struct("area_id", "avg_price")).alias("reports")
    )
    terms = reports.select("reports").mapInArrow(_compute_equation_terms, TERMS_SCHEMA)
    sums = [F.sum(name).alias(name) for name in terms.columns[2:]]
    totals = terms.groupBy("area_id", "other_id").agg(*sums).toArrow()
    return current.sparkSession.createDataFrame(_solve_price_levels(totals))


def _compute_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's normal equation terms, with the right-hand side on diagonal entries."""
    for batch in batches:
        day_idx = batch["reports"].value_parent_indices().to_numpy()
        area_ids, prices = (
            field.to_numpy() for field in batch["reports"].flatten().flatten()
        )
        areas, area_idx = np.unique(area_ids, return_inverse=True)
        present, log_prices = np.zeros((2, len(batch), len(areas)))
        present[day_idx, area_idx], log_prices[day_idx, area_idx] = 1, np.log(prices)
        weights = present / present.sum(axis=1, keepdims=True)
        row_counts = present.sum(axis=0)
        coefficients = np.diag(row_counts) - weights.T @ present
        deviations = log_prices.sum(axis=0) - weights.T @ log_prices.sum(axis=1)
        row_idx, col_idx = np.nonzero(present.T @ present)
        yield pa.record_batch(
            {
                "area_id": areas[row_idx],
                "other_id": areas[col_idx],
                "coefficient": coefficients[row_idx, col_idx],
                "deviation": deviations[row_idx] * (row_idx == col_idx),
                "row_count": row_counts[row_idx] * (row_idx == col_idx),
            }
        )


def _solve_price_levels(totals: pa.Table) -> pa.Table:
    area_ids, other_ids, values, *sums = (
        column.to_numpy() for column in totals.columns
    )
    areas, row_idx = np.unique(area_ids, return_inverse=True)
    coefficients = np.zeros((len(areas), len(areas)))
    coefficients[row_idx, np.searchsorted(areas, other_ids)] = values
    deviations, row_counts = (np.bincount(row_idx, terms) for terms in sums)
    # Effects are identified only up to a constant per connected component. Adding the component's
    # sum of effects to each of its equations enforces a zero sum without changing the fit.
    scale = np.maximum(row_counts, 1)
    constrained_matrix = coefficients / scale[:, None] + _transitive_closure(
        coefficients != 0
    )
    effects = np.linalg.solve(constrained_matrix, deviations / scale)
    levels = {
        "area_id": areas,
        "row_count": row_counts.astype(int),
        "price_level": np.exp(effects),
    }
    return pa.table(levels).filter(row_counts > 0)


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    reachable = (adjacency | np.eye(len(adjacency), dtype=bool)).astype(float)
    while not np.array_equal(expanded := np.sign(reachable @ reachable), reachable):
        reachable = expanded
    return reachable
