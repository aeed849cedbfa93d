"""Executor-side matching for one tile of description variants: generate candidate pairs in chunks and aggregate them."""

from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfprice.schemas import BARCODE, CHAIN

# Words are truncated to stems of this length for comparison, which tolerates common abbreviations.
STEM_LENGTH = 5
# Number of bins per feature: two for booleans, otherwise one per step of 0.1 starting at zero.
FEATURES = {
    "coverage": 11,
    "strays": 29,
    "same_size": 2,
    "same_brand": 2,
    "other_brand": 2,
    "price_gap": 21,
}

_WORD_PAIRS_PER_CHUNK = 1 << 20
_INT64_MIN = np.iinfo(np.int64).min


class _PaddedBatch(NamedTuple):
    """Members of one strip with similar word counts. Each member is one column of the zero-padded matrices."""

    strip: int
    rows: np.ndarray
    # Three layers: word IDs in alphabetical order, the exclusive end of each word's prefix range, and stem IDs.
    texts: np.ndarray
    text_keys: np.ndarray
    sought_keys: np.ndarray
    filed_keys: np.ndarray
    filed_members: np.ndarray


def listed_pairs(members: pa.Table, stems: pa.Table) -> pa.Table:
    """Return the two variant IDs of every candidate pair."""
    pair_rows = np.hstack(
        [
            np.empty((2, 0), int),
            *(chunk[:2] for chunk in _iter_pair_features(members, stems)),
        ]
    )
    return pa.table(
        list(members["spelling"].to_numpy()[pair_rows]),
        ["own_spelling", "other_spelling"],
    )


def counted_examples(members: pa.Table, stems: pa.Table) -> pa.Table:
    """Count candidate `pairs`, grouped by their features (rounded to one decimal) and whether their barcodes match."""
    barcode_ids = _encode_values(members[BARCODE])
    counts = np.zeros((*FEATURES.values(), 2), np.int64)
    scales = {name: 10 if num_bins > 2 else 1 for name, num_bins in FEATURES.items()}
    for query_rows, candidate_rows, features in _iter_pair_features(members, stems):
        bins = [
            (features[name] * scale + 0.5).astype(int) for name, scale in scales.items()
        ]
        np.add.at(
            counts.ravel(),
            np.ravel_multi_index(
                [*bins, barcode_ids[query_rows] == barcode_ids[candidate_rows]],
                counts.shape,
            ),
            1,
        )
    *bins, is_match = nonzero_indices = counts.nonzero()
    columns = {
        name: bin_indices / scales[name] for name, bin_indices in zip(FEATURES, bins)
    }
    return pa.table(
        {**columns, "is_match": is_match == 1, "pairs": counts[nonzero_indices]}
    )


def find_best_matches(
    members: pa.Table, stems: pa.Table, intercept: float, weights: Mapping[str, float]
) -> pa.Table:
    """Return each query row's highest-`score` candidate, breaking ties by `likeness`, then `other_spelling`."""
    variant_ids = members["spelling"].to_numpy()
    match_rows = np.full(len(members), -1)
    best_values = [
        np.full(len(members), min_value)
        for min_value in (-np.inf, _INT64_MIN, _INT64_MIN)
    ]
    for query_rows, candidate_rows, features in _iter_pair_features(members, stems):
        score = sum(
            (features[name] * weight for name, weight in weights.items()), intercept
        )
        top_pairs = np.flatnonzero(score >= best_values[0][query_rows])
        for level, values in enumerate(
            (score, features["likeness"], variant_ids[candidate_rows])
        ):
            queries, values = query_rows[top_pairs], values[top_pairs]
            for tie_breaker in best_values[level + 1 :]:
                tie_breaker[queries[values > best_values[level][queries]]] = _INT64_MIN
            np.maximum.at(best_values[level], queries, values)
            top_pairs = top_pairs[values == best_values[level][queries]]
        match_rows[query_rows[top_pairs]] = candidate_rows[top_pairs]
    matched = np.flatnonzero(match_rows >= 0)
    listings = members.select([CHAIN, BARCODE])
    columns = [
        *listings.take(matched).columns,
        *(values[matched] for values in best_values),
        *listings.take(match_rows[matched]).columns,
    ]
    column_names = [
        CHAIN,
        BARCODE,
        "score",
        "likeness",
        "other_spelling",
        "match_comercio",
        "match_producto",
    ]
    return pa.table(columns, column_names)


def _iter_pair_features(
    members: pa.Table, stems: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """Yield chunks of candidate pairs as (query row indices, candidate row indices, features and `likeness`)."""
    if not len(members):
        return
    column_names = CHAIN, "log_price", "stem_count", "has_size"
    chains, log_prices, stem_counts, has_size = (
        members[name].to_numpy() for name in column_names
    )
    brand_ids = _encode_values(members["brand"])
    tile_strips = {members[name][0].as_py() for name in ("low_strip", "high_strip")}
    for query_batch, index_batch in product(
        _build_padded_batches(members, stems), repeat=2
    ):
        if {query_batch.strip, index_batch.strip} != tile_strips:
            continue
        for left, right in _iter_candidate_pairs(query_batch, index_batch, chains):
            query_rows = query_batch.rows[left]
            candidate_rows = index_batch.rows[right]
            common_stems, differing_words, unmatched_words = _count_word_overlap(
                query_batch.texts.take(left, axis=2),
                index_batch.texts.take(right, axis=2),
            )
            both_branded = (
                np.minimum(brand_ids[query_rows], brand_ids[candidate_rows]) > 0
            )
            is_same_brand = brand_ids[query_rows] == brand_ids[candidate_rows]
            features = {
                "coverage": common_stems
                / np.maximum(stem_counts[query_rows], stem_counts[candidate_rows]),
                "strays": np.sqrt(unmatched_words),
                "same_size": has_size[query_rows],
                "same_brand": both_branded & is_same_brand,
                "other_brand": both_branded & ~is_same_brand,
                "price_gap": np.fmin(
                    np.abs(log_prices[query_rows] - log_prices[candidate_rows]), 0.5
                )
                * 4,
                "likeness": -differing_words.astype(np.int64),
            }
            yield query_rows, candidate_rows, features


def _build_padded_batches(members: pa.Table, stems: pa.Table) -> Iterator[_PaddedBatch]:
    """Encode words as integers and batch members by strip, bucketing by word count to minimize padding."""
    words, keys = (
        pc.list_flatten(members["words"]),
        pc.list_flatten(members["keys"]).to_numpy(),
    )
    vocabulary = words.unique().sort()
    # A tilde sorts after every letter and digit, so appending one gives the upper bound of a word's prefix range.
    sort_order = pc.sort_indices(
        pa.concat_arrays(
            [vocabulary, pc.replace_substring_regex(vocabulary, "(.)$", r"\1~")]
        )
    )
    prefix_ends = (
        1
        + np.cumsum(sort_order.to_numpy() < len(vocabulary))[np.argsort(sort_order)][
            len(vocabulary) :
        ]
    )
    stems = stems.sort_by([("members", "descending"), ("key", "descending")])
    word_stems = _encode_values(
        pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH),
        stems["stem"].combine_chunks(),
    )
    words, keys, prefix_ends, word_stems, stem_keys = (
        np.insert(values, 0, 0)
        for values in (
            _encode_values(words, vocabulary),
            keys,
            prefix_ends,
            word_stems,
            stems["key"].to_numpy(),
        )
    )
    word_counts, key_counts = (
        pc.list_value_length(members[name]).fill_null(0).to_numpy()
        for name in ("words", "keys")
    )
    num_lanes = members["lanes"][0].as_py()
    lane = members["lane"][0].as_py()
    strips = members["strip"].to_numpy()
    length_buckets = np.ceil(np.log2(np.maximum(word_counts / 6, 1)))
    for strip, length_bucket in product(np.unique(strips), np.unique(length_buckets)):
        if not len(
            rows := np.flatnonzero(
                (strips == strip) & (length_buckets == length_bucket)
            )
        ):
            continue
        word_ids = words[_padded_indices(word_counts, rows)]
        text_keys = keys[_padded_indices(key_counts, rows)]
        stems_by_rarity = np.sort(word_stems[word_ids], axis=0)[::-1]
        stems_by_rarity[1:][stems_by_rarity[1:] == stems_by_rarity[:-1]] = 0
        blocking_keys = np.vstack([text_keys, stem_keys[stems_by_rarity]])
        blocking_keys[blocking_keys % num_lanes != lane] = 0
        query_keys = (
            blocking_keys[: len(text_keys) + 1] * members["seeks"].to_numpy()[rows]
        )
        index_keys = blocking_keys[blocking_keys != 0]
        index_members = blocking_keys.nonzero()[1]
        key_order = np.argsort(index_keys)
        texts = np.array([word_ids, prefix_ends[word_ids], stems_by_rarity], np.int32)
        yield _PaddedBatch(
            strip,
            rows,
            texts,
            text_keys,
            query_keys,
            index_keys[key_order],
            index_members[key_order],
        )


def _encode_values(
    values: pa.ChunkedArray, vocabulary: pa.Array | None = None
) -> np.ndarray:
    """Encode values as 1-based IDs, by position in `vocabulary` if given. Nulls and unknown values map to 0."""
    vocabulary = values.unique() if vocabulary is None else vocabulary
    return pc.index_in(values, vocabulary, skip_nulls=True).fill_null(-1).to_numpy() + 1


def _padded_indices(lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return 1-based indices into a flattened list array, with one zero-padded column for each of `rows`."""
    positions = np.arange(1, lengths[rows].max(initial=1) + 1)[:, None]
    return np.where(
        positions <= lengths[rows], (np.cumsum(lengths) - lengths)[rows] + positions, 0
    )


def _iter_candidate_pairs(
    query_batch: _PaddedBatch, index_batch: _PaddedBatch, chains: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join queries to other chains' members on blocking key, emitting each pair only for its first shared key."""
    chunk_size = max(
        1,
        _WORD_PAIRS_PER_CHUNK
        // (query_batch.texts.shape[1] * index_batch.texts.shape[1]),
    )
    for key_position, query_keys in enumerate(query_batch.sought_keys):
        queries = np.flatnonzero(query_keys)
        queries = queries[np.argsort(query_keys[queries])]
        low, high = (
            np.searchsorted(index_batch.filed_keys, query_keys[queries], side)
            for side in ("left", "right")
        )
        end_offsets = np.cumsum(high - low)
        num_pairs = (high - low).sum()
        for start in range(0, num_pairs, chunk_size):
            pair_indices = np.arange(start, min(start + chunk_size, num_pairs))
            query_indices = np.searchsorted(end_offsets, pair_indices, "right")
            left = queries[query_indices]
            right = index_batch.filed_members[
                high[query_indices] - end_offsets[query_indices] + pair_indices
            ]
            previous_keys = query_batch.text_keys[:key_position].take(left, axis=1)
            candidate_keys = index_batch.text_keys.take(right, axis=1)
            is_duplicate = (
                (previous_keys[:, None] == candidate_keys).any(axis=1)
                & (previous_keys != 0)
            ).any(axis=0)
            is_valid = ~is_duplicate & (
                chains[query_batch.rows[left]] != chains[index_batch.rows[right]]
            )
            yield left[is_valid], right[is_valid]


def _count_word_overlap(
    left_texts: np.ndarray, right_texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each pair's common stems, differing words (present on one side only) and unmatched words.

    A differing word is unmatched if it has no prefix match among the other side's. The count is capped at 4 per side.
    """

    def count_true(mask: np.ndarray) -> np.ndarray:
        return mask.sum(axis=0, dtype=np.int32)

    (left_words, left_ends, left_stems), (right_words, right_ends, right_stems) = (
        left_texts,
        right_texts,
    )
    is_exact_match = left_words[:, None] == right_words
    left_only = (left_words > 0) & ~is_exact_match.any(axis=1)
    right_only = (right_words > 0) & ~is_exact_match.any(axis=0)
    is_prefix_match = (
        (left_words[:, None] < right_ends)
        & (right_words < left_ends[:, None])
        & left_only[:, None]
        & right_only
    )
    unmatched_words = count_true(left_only & ~is_prefix_match.any(axis=1)).clip(
        max=4
    ) + count_true(right_only & ~is_prefix_match.any(axis=0)).clip(max=4)
    return (
        count_true((left_stems > 0) & (left_stems[:, None] == right_stems).any(axis=1)),
        count_true(left_only) + count_true(right_only),
        unmatched_words,
    )
