"""Near-duplicate embedding detection: an exact cosine similarity join using dual-tree traversal of cover trees.

The top-level centres are chosen from a sample by farthest-first traversal. Every vector is assigned to the
Voronoi cell of its nearest centre, and each cell's covering radius is computed over all its vectors. Cells are
split into blocks of bounded size, each with its own cover tree. A block is compared only with the blocks of
cells that the radii cannot rule out. These block pairs are grouped into tiles of a few dozen blocks, so that
a block is shuffled once for many traversals.

The sample affects performance but never the result. Pruning requires clustered data: if vectors are spread
uniformly over many dimensions, every pair of blocks must be compared.
"""

import io
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.batches import Batches, map_groups
from shelfprice.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    DualTraversal,
    build_tree_order,
    distance,
    unit,
)
from shelfprice.llm.documents import with_component_min_rank
from shelfprice.scaling.components import connected_components
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.scaling.workspace import keeps_only_result, materialize

MAX_CELLS = 1024
SAMPLES_PER_CELL = 8

_BLOCKS_PER_BAND = 16
_TREE_SCHEMA = "block long, partners array<long>, tree binary"


class VoronoiCells(NamedTuple):
    """The top level of the tree. A vector whose dimension `n` differs from that of the centres goes in cell `-n`."""

    centres: np.ndarray
    radii: dict[int, float]
    blocks: dict[int, range]

    def blocks_within(
        self, max_distance: float, cell: int, points: np.ndarray
    ) -> np.ndarray:
        """Return the blocks of all cells that may contain a vector within `max_distance` of any of `cell`'s `points`."""
        cells = [cell]
        if cell >= 0:
            min_distances = (
                distance((points @ self.centres.T).max(axis=0)) - ROUNDING_TOLERANCE
            )
            cells = [
                other
                for other, radius in self.radii.items()
                if other >= 0 and min_distances[other] <= max_distance + radius
            ]
        return np.concatenate([self.blocks[other] for other in cells])


@keeps_only_result
def embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, block_size: int = 4096
) -> DataFrame:
    """Link every pair of rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` to other rows, `component_id` (the smallest id in its
    connected component), and `kept` (true if that id is the row's own). A block has about `block_size` vectors.

    Null, empty or zero vectors, and those with a null or non-finite element, are never linked. Nor are vectors
    of different dimensions. Duplicate rows link to each other and get the same result. `component_id` is null
    only if every id in the component is null. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    vec_id = F.col("vec_id")
    rows = embeddings.select(
        vec_id.cast("long"), _valid_vector_or_null(F.col("embedding")).alias("vector")
    )
    by_vector = rows.dropna(subset="vector").groupBy("vector")
    distinct_vectors = by_vector.agg(
        F.count("*").alias("copies"), F.min(vec_id).alias("rank")
    )
    vectors = materialize(
        distinct_vectors.withColumn("id", F.monotonically_increasing_id())
    )

    trees = materialize(
        _build_block_trees(vectors, threshold, block_size), large_rows=True
    )
    tiles, bands = _assign_tiles(trees)
    traverse = partial(_traverse_tile, bands=bands, threshold=threshold)
    matches = materialize(
        map_groups(tiles, "tile", traverse, "id long, links long, root long")
    )

    components = with_component_min_rank(
        vectors.select("id", "rank"), connected_components(matches.select("id", "root"))
    )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    vector_results = (
        vectors.drop("rank").join(components, "id").join(link_counts, "id", "left")
    )
    component_id = F.coalesce("leader", vec_id)
    return lookup_join(
        rows, vector_results.filter("links > 0 OR copies > 1"), ["vector"], "left"
    ).select(
        vec_id,
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def _valid_vector_or_null(embedding: Column) -> Column:
    """Return the vector if it is non-zero and all its elements are non-null and finite, otherwise null."""
    is_finite = F.forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.when(is_finite & F.exists(embedding, lambda value: value != 0), embedding)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _build_block_trees(
    vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return one row per block, with its serialized `tree` and the blocks to compare it with in `partners`."""
    centres = _select_top_centres(vectors, block_size)
    members = vectors.select("id", "copies", "vector")
    schema = members.withColumns(
        {"cell": F.lit(0).cast("long"), "distance": F.lit(0.0)}
    ).schema
    with_cells = materialize(
        members.mapInArrow(partial(_assign_cells, centres=centres), schema)
    )
    # The cell stats are small enough to collect: one row per centre, plus one for each other vector dimension.
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    cell_stats = with_cells.groupBy("cell").agg(
        F.max("distance").alias("radius"), num_blocks
    )
    cell_stats = materialize(
        cell_stats.withColumn("stop", F.sum("blocks").over(Window.orderBy("cell")))
    )
    cell_rows = cell_stats.collect()
    block_ranges = {
        row.cell: range(row.stop - row.blocks, row.stop) for row in cell_rows
    }
    cells = VoronoiCells(
        centres, {row.cell: row.radius for row in cell_rows}, block_ranges
    )
    block = F.col("stop") - 1 - F.pmod(F.xxhash64("vector"), F.col("blocks"))
    with_blocks = with_cells.join(F.broadcast(cell_stats), "cell").select(
        block.alias("block"), "cell", *members.columns
    )
    return map_groups(
        with_blocks,
        "block",
        partial(_build_tree, cells=cells, threshold=threshold),
        _TREE_SCHEMA,
    )


def _assign_tiles(trees: DataFrame) -> tuple[DataFrame, int]:
    """Assign blocks to bands round-robin, and replicate each block to every `tile` (pair of bands) that needs it."""
    min_bands_for_parallelism = math.isqrt(2 * get_parallelism(trees.sparkSession)) + 1
    bands = max(math.ceil(trees.count() / _BLOCKS_PER_BAND), min_bands_for_parallelism)
    block_band = F.col("block") % bands
    partner_band = F.col("partner") % bands
    tile = (
        F.least(block_band, partner_band) * bands + F.greatest(block_band, partner_band)
    ).alias("tile")
    pairs = trees.select("block", F.explode("partners").alias("partner"))
    tile_blocks = pairs.select(
        tile, F.explode(F.array("block", "partner")).alias("block")
    )
    tiles_by_block = tile_blocks.groupBy("block").agg(
        F.collect_set("tile").alias("tiles")
    )
    return (
        trees.join(tiles_by_block, "block").select(
            F.explode("tiles").alias("tile"), *trees.columns
        ),
        bands,
    )


def _select_top_centres(vectors: DataFrame, block_size: int) -> np.ndarray:
    """Select up to `MAX_CELLS` centres by farthest-first traversal, so they form a level of the sample's cover tree."""
    num_vectors = vectors.count()
    num_centres = min(MAX_CELLS, math.ceil(num_vectors / block_size))
    sample_size = SAMPLES_PER_CELL * (num_centres + 8)
    sample = (
        vectors.select("vector")
        .sample(sample_size / max(num_vectors, sample_size), 0)
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    if not len(sample):
        return np.zeros((0, 0))
    dims = pc.list_value_length(sample).to_numpy()
    points = unit(_to_matrix(sample.filter(dims == np.bincount(dims).argmax())))
    centre_indices = [0]
    max_similarity = points @ points[0]
    while len(centre_indices) < num_centres:
        centre_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[centre_indices[-1]])
    return points[centre_indices]


def _assign_cells(batches: Batches, centres: np.ndarray) -> Batches:
    """Add each vector's `cell`, and its `distance` from the cell's centre."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy().astype(np.int64)
        cells = -dims
        distances = np.zeros(len(dims))
        has_centre_dim = dims == centres.shape[1]
        if has_centre_dim.any():
            cosines = (
                unit(_to_matrix(batch["vector"].filter(has_centre_dim))) @ centres.T
            )
            cells[has_centre_dim], distances[has_centre_dim] = cosines.argmax(
                axis=1
            ), distance(cosines.max(axis=1))
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "distance", pa.array(distances)
        )


def _build_tree(
    members: pa.RecordBatch, cells: VoronoiCells, threshold: float
) -> Batches:
    block = members["block"][0].as_py()
    points = unit(_to_matrix(members["vector"]))
    order, first_levels = build_tree_order(points)
    members = members.take(order)
    partners = cells.blocks_within(
        distance(threshold), members["cell"][0].as_py(), points
    )
    buffer = io.BytesIO()
    for column in (
        members["id"],
        members["copies"],
        members["vector"].flatten(),
        first_levels,
    ):
        np.save(buffer, column)
    yield pa.record_batch(
        {
            "block": [block],
            "partners": [partners[partners >= block]],
            "tree": [buffer.getvalue()],
        }
    )


def _load(serialized_tree: pa.Scalar) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    buffer = io.BytesIO(serialized_tree.as_py())
    ids, copies, vectors, first_levels = (np.load(buffer) for _ in range(4))
    return (
        ids,
        copies,
        CoverTree(
            vectors.astype(np.float64).reshape(len(ids), -1), copies, first_levels
        ),
    )


def _traverse_tile(tile: pa.RecordBatch, bands: int, threshold: float) -> Batches:
    """For each block pair in the tile, yield the linked vectors with their link count and local component root."""
    blocks = tile["block"].to_numpy()
    band_sum = sum(divmod(tile["tile"][0].as_py(), bands))
    for left_index, block in enumerate(blocks):
        left_ids, copies, left = _load(tile["tree"][left_index])
        is_partner = np.isin(blocks, tile["partners"][left_index].values) & (
            blocks % bands + block % bands == band_sum
        )
        for right_index in np.flatnonzero(is_partner):
            right_ids, _, right = _load(tile["tree"][right_index])
            traversal = DualTraversal(left, right, threshold)
            ids = np.concatenate([left_ids, right_ids])
            link_counts = traversal.links()
            if right_index == left_index:
                link_counts = link_counts[: len(left)] - copies
            linked = np.flatnonzero(link_counts)
            yield pa.record_batch(
                {
                    "id": ids[linked],
                    "links": link_counts[linked],
                    "root": ids[traversal.roots()[linked]],
                }
            )
