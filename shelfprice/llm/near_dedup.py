"""Near-duplicate document detection using a Chosen Path set similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Documents with
identical shingles are first deduplicated into a single set. Then:

1. Route each set through several independent trees by its MinHash tokens. Most sets share no node with
   another set and need no further work.
2. Compare each remaining set with its hub (the best-connected set it shares a node with) and with one block
   of the other sets assigned to that hub. This links a near-duplicate cluster of any size in linear time.
3. Drop nodes whose sets are already in one component. Split oversized nodes for as long as that reduces the
   number of pairs, then compare the remaining pairs exhaustively by signature, in tiles of bounded size.
4. Verify candidate pairs block by block, so a set is shuffled once per block rather than once per pair. For
   this step, sets that are not connected to their hub are assigned to separate blocks.

Every edge is verified against the full shingle sets, and only a spanning forest of the edges is written.
"""

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.batches import (
    Batches,
    coalesce_batches,
    map_groups,
    lengths_to_offsets,
    slice_text_batches,
    binary_to_numpy,
)
from shelfprice.llm.documents import (
    doc_key,
    filter_kept_documents,
    text_or_empty,
    with_component_min_rank,
    with_component_roots,
)
from shelfprice.llm.shingles import (
    NUM_SUBTREES,
    Forest,
    read_signatures,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from shelfprice.scaling.components import connected_components
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import keeps_only_result, materialize

# Each set counts as at least this many shingles when sizing blocks, which also bounds the sets per block.
_MIN_SET_WEIGHT = 256
# Split a node only if at most this fraction of its pairs remains afterwards.
_BRANCHING_THRESHOLD = 0.75


@keeps_only_result
def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.995,
    leaf_size: int = 512,
    block_shingles: int = 1 << 19,
    seed: int = 1,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into components connected by Jaccard similarity >= `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the component),
    `kept` (true for the component's representative) and `doc_key`. There are no false-positive edges. A pair
    exactly at the threshold is found with probability at least `recall`, and more similar pairs with much
    higher probability. Nodes with up to `leaf_size` sets are compared exhaustively, and full shingle sets are
    compared in blocks of `block_shingles`.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words is a single shingle. Null or blank texts match nothing and are kept. A null id is used as the
    `component_id` only if the component has no other id. Duplicate rows get the same result, and if different
    texts in a component share an id, only one is kept. Other columns are ignored, and empty input returns an
    empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0):
        raise ValueError(
            "Threshold and recall must lie between 0 and 1, and a shingle needs a word."
        )
    forest = Forest.for_recall(threshold, recall)
    texts = docs.select(doc_key(), text_or_empty())
    schema = (
        texts.drop("text")
        .schema.add("n_shingles", "long")
        .add("set_key", "binary")
        .add("signature", "binary")
    )
    doc_signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, width=shingle_words), schema)
    )
    sets = materialize(_deduplicate_sets(doc_signatures))

    members = materialize(_find_shared_nodes(sets, forest, seed))
    hub_members = _select_hubs(members).join(
        sets.select("id", "rank.doc_key", "n_shingles", "signature"), "id"
    )
    hub_members = _assign_blocks(hub_members, ["hub"], block_shingles)
    candidate_sets = materialize(_with_shingles(hub_members, texts, shingle_words))
    hub_groups = candidate_sets.select(
        F.col("block").alias("meeting"), F.explode(F.array("id", "hub")).alias("id")
    )
    components = connected_components(
        _verify_candidates(hub_groups, candidate_sets, forest)
    )

    sketches = materialize(
        _reassign_blocks(candidate_sets.drop("shingles"), components, block_shingles)
    )
    tiles = _assign_tiles(
        _leaves(members, sketches, forest, leaf_size), leaf_size
    ).join(sketches, "id")
    candidate_groups = map_groups(
        tiles,
        "tile",
        partial(_compare_signatures, forest=forest),
        "meeting long, id long",
    )
    edges = materialize(_verify_candidates(candidate_groups, candidate_sets, forest))
    if not edges.isEmpty():
        components = connected_components(components.union(edges))

    representatives = with_component_min_rank(
        sets.select("id", "rank", "set_key"), components
    ).select("set_key", "leader")
    representative_key = F.coalesce("leader.doc_key", "doc_key")
    return lookup_join(
        doc_signatures.drop("signature"), representatives, ["set_key"], "left"
    ).select(
        "doc_key.doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == F.col("doc_key")).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return one row per component found by `near_duplicates`, preserving all input columns."""
    return filter_kept_documents(docs, near_duplicates(docs, threshold, shingle_words))


def _compute_signatures(batches: Batches, width: int) -> Batches:
    for batch in slice_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": [
                    signature.tobytes()
                    for signature in compute_minhash_signatures(sets)
                ],
            }
        )


def _deduplicate_sets(doc_signatures: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with a unique `id` and the minimum `rank` of its documents."""
    rank = F.struct(F.col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")
    sets = (
        doc_signatures.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "signature")
        .agg(F.min(rank).alias("rank"))
    )
    return sets.withColumn("id", F.monotonically_increasing_id())


def _find_shared_nodes(sets: DataFrame, forest: Forest, seed: int) -> DataFrame:
    """Route each set through the top levels of every tree and return (`node`, `id`) for nodes with multiple sets.

    Only one member per node and batch is counted across batches. The others are already known to share their
    node, so they are salted to keep a hot node from being shuffled to a single partition.
    """

    def assign_nodes(batches: Batches) -> Batches:
        for batch in batches:
            roots = np.full(batch.num_rows, seed << 16)
            rows, nodes = forest.descend(
                read_signatures(batch["signature"]), roots, forest.trees
            )
            _, first_indices, inverse, counts = np.unique(
                nodes, return_index=True, return_inverse=True, return_counts=True
            )
            ids = batch["id"].to_numpy()[rows]
            salts = ids + 1
            salts[first_indices] = 0
            yield pa.record_batch(
                {
                    "node": nodes,
                    "id": ids,
                    "salt": salts,
                    "in_company": counts[inverse] > 1,
                }
            )

    paths = sets.select("id", "signature").mapInArrow(
        assign_nodes, "node long, id long, salt long, in_company boolean"
    )
    with_counts = paths.withColumn(
        "batches", F.count("*").over(Window.partitionBy("node", "salt"))
    )
    return with_counts.filter("in_company OR batches > 1").select("node", "id")


def _select_hubs(members: DataFrame) -> DataFrame:
    """Return the `hub` of each `id`: the set with the largest total node size among itself and its neighbors."""
    with_sizes = lookup_join(members, members.groupBy("node").count(), ["node"])
    hub_score = F.struct(
        F.sum("count").over(Window.partitionBy("id")).alias("company"), "id"
    )
    scored = materialize(with_sizes.select("node", "id", hub_score.alias("standing")))
    best = lookup_join(
        scored.drop("standing"),
        scored.groupBy("node").agg(F.max("standing").alias("best")),
        ["node"],
    )
    return best.groupBy("id").agg(F.max("best")["id"].alias("hub"))


def _assign_blocks(
    sets: DataFrame, group_cols: list[str], block_shingles: int
) -> DataFrame:
    """Hash-partition the sets in each `group_cols` group into blocks of bounded size, adding a `block` column."""
    sets = materialize(sets)
    total_weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT)))
    block_counts = sets.groupBy(*group_cols).agg(
        F.ceil(total_weight / block_shingles).alias("blocks")
    )
    block = F.xxhash64(*group_cols, _hash_slice_id(F.col("blocks")))
    return (
        lookup_join(sets, block_counts, group_cols)
        .withColumn("block", block)
        .drop("blocks")
    )


def _reassign_blocks(
    hub_members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each set's `root`, its previous block (`met`) and a new `block` based on whether it connects to its hub."""
    hubs = with_component_roots(
        hub_members.select(F.col("hub").alias("id")).distinct(), components
    ).toDF("hub", "hub_root")
    with_roots = with_component_roots(
        lookup_join(hub_members, hubs, ["hub"]), components
    ).withColumnRenamed("block", "met")
    flagged = with_roots.withColumn("reached", F.col("root") == F.col("hub_root"))
    return _assign_blocks(flagged, ["hub", "reached"], block_shingles).select(
        "id", "root", "met", "block", "signature"
    )


def _hash_slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_slices)


def _with_shingles(
    candidate_sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Re-read the candidates' texts and add a `shingles` column. Only candidate sets are ever stored in full."""

    def add_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = [
                shingles.tobytes()
                for shingles in compute_shingle_sets(batch["text"], width)
            ]
            yield batch.drop_columns("text").append_column("shingles", pa.array(sets))

    candidate_texts = (
        texts.join(candidate_sets, "doc_key").drop("doc_key").dropDuplicates(["id"])
    )
    return candidate_texts.mapInArrow(
        add_shingles, candidate_texts.drop("text").schema.add("shingles", "binary")
    )


def _verify_candidates(
    candidate_groups: DataFrame, candidate_sets: DataFrame, forest: Forest
) -> DataFrame:
    """Compare the full shingle sets in each group (`meeting`, `id`) and return a spanning forest of the matches."""
    full_sets = candidate_groups.distinct().join(
        candidate_sets.select("id", "signature", "shingles"), "id"
    )
    return map_groups(
        full_sets,
        "meeting",
        partial(_link_similar_sets, forest=forest),
        "node long, root long",
    )


def _link_similar_sets(meeting: pa.RecordBatch, forest: Forest) -> Batches:
    """Find connected components by breadth-first search, comparing each member only with unvisited sets."""
    if meeting.num_rows < 2:
        return
    ids = meeting["id"].to_numpy()
    signatures = read_signatures(meeting["signature"])
    sizes = pc.binary_length(meeting["shingles"]).to_numpy().astype(np.int64) // 8
    encoded = pa.array(
        binary_to_numpy(meeting["shingles"], np.uint64)
    ).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])
    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    min_jaccard = Fraction(forest.threshold).limit_denominator(1_000_000)

    def is_similar(member: int, others: np.ndarray) -> np.ndarray:
        shingle_mask[sets[member]] = True
        hits = shingle_mask[np.concatenate([sets[other] for other in others])]
        shingle_mask[sets[member]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        return (
            overlap * min_jaccard.denominator
            >= (sizes[member] + sizes[others] - overlap) * min_jaccard.numerator
        )

    roots, unvisited = ids.copy(), np.argsort(ids)
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            is_match = forest.promising(signatures[member], signatures[unvisited])
            if is_match.any():
                is_match[np.flatnonzero(is_match)] = is_similar(
                    member, unvisited[is_match]
                )
                component.extend(unvisited[is_match])
                unvisited = unvisited[~is_match]
        roots[component] = ids[component[0]]
    if (non_root := roots != ids).any():
        yield pa.record_batch({"node": ids[non_root], "root": roots[non_root]})


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Filter (`node`, `id`, `root`) rows to nodes that span multiple components, and add per-node statistics.

    Adds `size` (number of members), `main` (root of the largest component), `outsiders` (number of members
    outside that component) and `pairs` (number of cross-component pairs).
    """
    count = F.col("count")
    node_stats = (
        members.groupBy("node", "root")
        .count()
        .groupBy("node")
        .agg(
            F.sum(count).alias("size"),
            F.max(F.struct(count, "root"))["root"].alias("main"),
            (F.sum(count) - F.max(count)).alias("outsiders"),
            ((F.pow(F.sum(count), 2) - F.sum(F.pow(count, 2))) / 2).alias("pairs"),
        )
    )
    return materialize(
        lookup_join(members, node_stats.filter("outsiders > 0"), ["node"])
    )


def _leaves(
    members: DataFrame, sketches: DataFrame, forest: Forest, leaf_size: int
) -> DataFrame:
    """Split oversized nodes until each is small enough or its sets are too similar to separate."""

    def assign_child_nodes(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, 1 << 20):
            rows, nodes = forest.descend(
                read_signatures(batch["signature"]),
                batch["parent"].to_numpy(),
                NUM_SUBTREES,
            )
            yield batch.drop_columns("signature").take(rows).append_column(
                "node", pa.array(nodes)
            )

    members = _find_unresolved_nodes(
        materialize(members.join(sketches.select("id", "root"), "id"))
    )
    columns, leaves = members.columns, []
    while not (oversized := members.filter(F.col("outsiders") > leaf_size)).isEmpty():
        parents = oversized.select(
            "id", F.col("node").alias("parent"), F.col("pairs").alias("parent_pairs")
        )
        parents = parents.join(sketches.select("id", "root", "signature"), "id")
        children = materialize(
            parents.mapInArrow(
                assign_child_nodes, parents.drop("signature").schema.add("node", "long")
            )
        )
        children = _find_unresolved_nodes(children)
        child_pairs = children.groupBy("parent", "parent_pairs").agg(
            F.sum(F.col("pairs") / F.col("size")).alias("pairs")
        )
        dense = materialize(
            child_pairs.filter(
                F.col("pairs") > _BRANCHING_THRESHOLD * F.col("parent_pairs")
            ).select("parent")
        )
        leaves.append(members.filter(F.col("outsiders") <= leaf_size))
        leaves.append(lookup_join(oversized, dense.toDF("node"), ["node"], "left_semi"))
        members = materialize(
            lookup_join(children, dense, ["parent"], "left_anti").select(*columns)
        )
    return reduce(DataFrame.unionByName, leaves, members)


def _assign_tiles(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Split each leaf into slices and return (`tile`, `id`) for every slice pair that may hold a cross-component pair.

    The largest component gets its own slices, which do not need to be compared with each other.
    """
    size = F.col("size")
    outsiders = F.col("outsiders")
    num_outer_slices = F.ceil(outsiders / leaf_size)
    num_main_slices = F.ceil((size - outsiders) / leaf_size)
    in_main = (size > leaf_size) & (F.col("root") == F.col("main"))
    slice_id = F.when(
        in_main, num_outer_slices + _hash_slice_id(num_main_slices)
    ).otherwise(_hash_slice_id(num_outer_slices))
    num_tiles = F.when(in_main | (size <= leaf_size), num_outer_slices).otherwise(
        num_outer_slices + num_main_slices
    )
    pairs = leaves.select(
        "node",
        "id",
        slice_id.alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    return pairs.select(
        F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
        "id",
    )


def _compare_signatures(tile: pa.RecordBatch, forest: Forest) -> Batches:
    """Emit (`meeting`, `id`) for both sets of each candidate pair not yet compared, keyed by their two blocks."""
    ids, roots, prev_blocks, blocks = (
        tile[name].to_numpy() for name in ("id", "root", "met", "block")
    )
    if (prev_blocks == prev_blocks[0]).all():
        return
    signatures = read_signatures(tile["signature"])
    unique_roots, counts = np.unique(roots, return_counts=True)
    unvisited = np.ones(len(ids), bool)
    assignments = set()
    for member in np.flatnonzero(roots != unique_roots[counts.argmax()]):
        unvisited[member] = False
        others = np.flatnonzero(
            unvisited & (roots != roots[member]) & (prev_blocks != prev_blocks[member])
        )
        others = others[forest.promising(signatures[member], signatures[others])]
        group_keys = (blocks[others] + blocks[member]).tolist()
        assignments.update(zip(group_keys, ids[others].tolist()))
        assignments.update(
            (group_key, int(ids[member])) for group_key in set(group_keys)
        )
    if assignments:
        yield pa.record_batch(
            [pa.array(column) for column in zip(*assignments)], names=["meeting", "id"]
        )
