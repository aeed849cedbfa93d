"""Pairwise price comparison between stores.

A self-join on barcode would produce a row for every store pair and barcode. Instead, each task pivots
a chunk of barcodes into a barcode-by-store matrix and aggregates it with matrix products, so that only
partial totals per store pair are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, STORE_KEY

STORE_A = [f"{name}_a" for name in STORE_KEY]
STORE_B = [f"{name}_b" for name in STORE_KEY]

_TOTALS = {
    "shared": "bigint",
    "contested": "bigint",
    "a_cheaper": "bigint",
    "b_cheaper": "bigint",
    "log_gap": "double",
    "weight": "double",
    "weighted_log_gap": "double",
}
_MATRIX_CELLS = 2_000_000


def compute_pair_totals(prices: DataFrame) -> DataFrame:
    """Aggregate over the barcodes priced by both stores, for every store pair (a, b) with a <= b.

    `shared` counts these barcodes, and `contested` counts those priced by two or more stores.
    `log_gap` sums ln(a's price / b's price). In `weight` and `weighted_log_gap`, each barcode is weighted
    by the reciprocal of the number of stores that price it.
    """
    store_price = F.struct(*STORE_KEY, F.col("price").cast("double").alias("price"))
    price_lists = (
        prices.repartition(BARCODE)
        .groupBy(BARCODE)
        .agg(F.collect_list(store_price).alias("prices"))
        .select("prices")
    )
    output_schema = dict.fromkeys(STORE_A + STORE_B, "bigint") | _TOTALS
    partial_totals = price_lists.mapInArrow(
        _compute_partial_totals, ", ".join(map(" ".join, output_schema.items()))
    )
    return partial_totals.groupBy(*STORE_A, *STORE_B).agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )


def is_self_pair() -> Column:
    """Return whether a `compute_pair_totals` row pairs a store with itself, and so covers its full assortment."""
    return F.array(*STORE_A) == F.array(*STORE_B)


def compare_store_pairs(prices: DataFrame) -> DataFrame:
    """Compute assortment overlap, cheaper-barcode counts and price ratio for each store pair that shares a barcode."""
    totals = materialize(compute_pair_totals(prices))
    assortment_sizes = totals.filter(is_self_pair()).select(*STORE_A, "shared")
    pairs = (
        totals.filter(~is_self_pair())
        .join(assortment_sizes.toDF(*STORE_A, "range_a"), STORE_A)
        .join(assortment_sizes.toDF(*STORE_B, "range_b"), STORE_B)
    )
    shared = F.col("shared")
    return pairs.select(
        *STORE_A,
        *STORE_B,
        "shared",
        "a_cheaper",
        "b_cheaper",
        (shared - F.col("a_cheaper") - F.col("b_cheaper")).alias("same_price"),
        (shared / (F.col("range_a") + F.col("range_b") - shared)).alias("overlap"),
        F.exp(F.col("log_gap") / shared).alias("price_ratio"),
    )


def _compute_partial_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _compute_chunk_totals(batch["prices"])


def _compute_chunk_totals(price_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Aggregate per-barcode price lists into store pair totals, splitting recursively to bound the matrix size."""
    chains, banners, prices = (
        field.to_numpy() for field in price_lists.flatten().flatten()
    )
    stores, store_indices = np.unique(
        np.column_stack([chains, banners]), axis=0, return_inverse=True
    )
    if len(price_lists) > 1 and len(price_lists) * len(stores) > _MATRIX_CELLS:
        yield from _compute_chunk_totals(price_lists[: len(price_lists) // 2])
        yield from _compute_chunk_totals(price_lists[len(price_lists) // 2 :])
        return

    price_matrix = np.full((len(price_lists), len(stores)), np.nan)
    price_matrix[
        pc.list_parent_indices(price_lists).to_numpy(), store_indices.ravel()
    ] = prices
    totals = _compute_matrix_totals(price_matrix)
    idx_a, idx_b = np.nonzero(np.triu(totals["shared"]))
    arrays = [
        *stores[idx_a].T,
        *stores[idx_b].T,
        *(totals[name][idx_a, idx_b] for name in _TOTALS),
    ]
    yield pa.record_batch(arrays, [*STORE_A, *STORE_B, *_TOTALS])


def _compute_matrix_totals(price: np.ndarray) -> dict[str, np.ndarray]:
    """Compute one store-by-store matrix per total from a barcode-by-store price matrix with NaN for missing prices."""
    has_price = (price > 0).astype(float)
    log_price = np.nan_to_num(np.log(price))
    store_counts = has_price.sum(axis=1, keepdims=True)
    weights = has_price / store_counts
    cheaper_counts = np.stack(
        [
            (store_prices[store_prices > 0, None] < price[store_prices > 0]).sum(axis=0)
            for store_prices in price.T
        ]
    )
    log_sums = log_price.T @ has_price
    weighted_log_sums = log_price.T @ weights
    return {
        "shared": (has_price.T @ has_price).astype("int64"),
        "contested": (has_price.T @ (has_price * (store_counts > 1))).astype("int64"),
        "a_cheaper": cheaper_counts,
        "b_cheaper": cheaper_counts.T,
        "log_gap": log_sums - log_sums.T,
        "weight": has_price.T @ weights,
        "weighted_log_gap": weighted_log_sums - weighted_log_sums.T,
    }
