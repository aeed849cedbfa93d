"""Estimate each store's overall price level, adjusted for its assortment.

The model is the least-squares fit of ln(price) = barcode effect + store effect. Eliminating the barcode
effects leaves one equation per store, L x = gap, where L is the Laplacian of the weighted graph of store
pairs. The price table is therefore scanned once, and the solver reads only the store pair table. The
minimum-norm solution has zero mean over each connected component of the graph.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.store_pairs import (
    STORE_A,
    STORE_B,
    is_self_pair,
    compute_pair_totals,
)
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BANNER, CHAIN, STORE_KEY

# Maximum number of stores to solve on the driver as a dense system, which keeps the matrix within 8 MB.
DENSE_STORE_LIMIT = 1000


def estimate_price_levels(
    prices: DataFrame, dense_limit: int = DENSE_STORE_LIMIT
) -> DataFrame:
    """Return the `price_level` and number of shared `barcodes` for each store that shares a barcode with another."""
    pair_totals = materialize(compute_pair_totals(prices))
    stores = (
        pair_totals.filter(is_self_pair())
        .select(*STORE_A, "contested")
        .toDF(*STORE_KEY, "barcodes")
    )
    edges = _build_store_edges(pair_totals.filter(~is_self_pair()))
    store_count = stores.count()
    effects = (
        _solve_dense(edges)
        if store_count <= dense_limit
        else _solve_by_conjugate_gradients(edges, store_count)
    )
    return stores.join(
        effects.select("store.*", F.exp("effect").alias("price_level")), STORE_KEY
    )


def _build_store_edges(pairs: DataFrame) -> DataFrame:
    """Return an edge in each direction for every store pair, with columns `store`, `other`, `weight` and `gap`."""

    def store_struct(chain_col: str, banner_col: str) -> Column:
        return F.struct(F.col(chain_col).alias(CHAIN), F.col(banner_col).alias(BANNER))

    store_a = store_struct(*STORE_A)
    store_b = store_struct(*STORE_B)
    gap = F.col("weighted_log_gap")
    edges = pairs.select(store_a, store_b, "weight", gap).union(
        pairs.select(store_b, store_a, "weight", -gap)
    )
    return edges.toDF("store", "other", "weight", "gap")


def _solve_dense(edges: DataFrame) -> DataFrame:
    """Solve for the store effects on the driver. The caller must check that the store count is small enough."""
    edge_table = edges.select("store.*", "other.*", "weight", "gap").toArrow()
    chain, banner, other_chain, other_banner, weight, gap = (
        column.to_numpy() for column in edge_table.columns
    )
    stores, row_indices = np.unique(
        np.column_stack([chain, banner]), axis=0, return_inverse=True
    )
    # Every edge appears in both directions, so source and destination stores get the same indices.
    _, col_indices = np.unique(
        np.column_stack([other_chain, other_banner]), axis=0, return_inverse=True
    )
    adjacency = np.zeros((len(stores), len(stores)))
    adjacency[row_indices.ravel(), col_indices.ravel()] = weight
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.linalg.pinv(laplacian, rcond=1e-13, hermitian=True) @ np.bincount(
        row_indices.ravel(), gap, len(stores)
    )
    solution = edges.sparkSession.createDataFrame(
        pa.table([*stores.T, effects], [*STORE_KEY, "effect"])
    )
    return solution.select(F.struct(*STORE_KEY).alias("store"), "effect")


def _solve_by_conjugate_gradients(
    edges: DataFrame, store_count: int, tolerance: float = 1e-11
) -> DataFrame:
    """Solve for the store effects with a join and aggregation per iteration. Starting at zero gives the minimum norm."""
    residual = F.col("residual")
    direction = F.col("direction")
    laplacian_product = F.col("image")
    state = materialize(
        edges.groupBy("store").agg(
            F.sum("weight").alias("degree"),
            F.lit(0.0).alias("effect"),
            F.sum("gap").alias("residual"),
            F.sum("gap").alias("direction"),
        )
    )
    squared_error, scale = state.agg(
        F.sum(residual**2), F.sum(F.col("degree") ** 2)
    ).first()
    # In exact arithmetic this would converge in at most one iteration per store.
    for _ in range(10 * store_count):
        if not squared_error or squared_error <= scale * tolerance**2:
            return state.select("store", "effect")
        state = materialize(_with_laplacian_product(state, edges))
        step_size = (
            squared_error / state.agg(F.sum(direction * laplacian_product)).first()[0]
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * laplacian_product,
            }
        )
        previous_squared_error = squared_error
        squared_error = state.agg(F.sum(residual**2)).first()[0]
        state = state.withColumn(
            "direction", residual + squared_error / previous_squared_error * direction
        )
    raise ArithmeticError("The store effects did not converge.")


def _with_laplacian_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add an `image` column with the product of the Laplacian and the search direction."""
    neighbours = lookup_join(
        edges, state.select(F.col("store").alias("other"), "direction"), ["other"]
    )
    neighbour_sums = neighbours.groupBy("store").agg(
        F.sum(F.col("weight") * F.col("direction")).alias("pull")
    )
    laplacian_product = F.col("degree") * F.col("direction") - F.col("pull")
    return (
        state.join(neighbour_sums, "store")
        .withColumn("image", laplacian_product)
        .drop("pull")
    )
