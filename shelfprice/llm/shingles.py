"""Word shingle sets, MinHash signatures, and Chosen Path trees for generating candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfprice.llm.batches import (
    repeat_indices,
    lengths_to_offsets,
    splitmix64,
    split_words,
    binary_to_numpy,
)

SIGNATURE_LENGTH = 128
# Number of tree levels traversed between shuffles, and number of subtrees built from an oversized node.
NUM_STEPS = 4
NUM_SUBTREES = 2

_TOKEN_DTYPE = np.dtype("<u2")
_HASH_MULTIPLIERS = (
    splitmix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_CONVERGENCE_ITERATIONS = 50


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than `width` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still yields one full-width shingle.
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles * _ROLLING_HASH_BASE + hashes[offset : offset + len(shingles)]
        )
    shingles = splitmix64(shingles)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [
        _deduplicate_sorted(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return `SIGNATURE_LENGTH` MinHash values per set. Each matches across two sets with their Jaccard similarity as its probability."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(shingle_sets), SIGNATURE_LENGTH), _TOKEN_DTYPE)
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts)
        for multiplier in _HASH_MULTIPLIERS
    ]
    signatures[sizes > 0] = np.transpose(min_hashes) >> 1
    return signatures


def read_signatures(column: pa.Array) -> np.ndarray:
    """Decode a binary column of signatures into a matrix with one row per signature."""
    return binary_to_numpy(column, _TOKEN_DTYPE).reshape(-1, SIGNATURE_LENGTH)


@dataclass(frozen=True)
class Forest:
    """Chosen Path search parameters: similarity `threshold`, number of `trees`, and minimum MinHash matches (`least_agreement`)."""

    threshold: float
    trees: int
    least_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Forest":
        """Return the smallest forest that achieves `recall` for pairs exactly at the threshold, at any tree depth."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, count)) for count in match_counts]
        )
        match_probs = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SIGNATURE_LENGTH - match_counts)
        )
        min_matches = int(np.searchsorted(np.cumsum(match_probs), (1 - recall) / 10))
        if min_matches == 0:
            raise ValueError(
                "Signatures are too short to reach this recall at so low a threshold."
            )
        miss_probs = np.where(
            match_counts < min_matches,
            1.0,
            _miss_probability(match_counts / SIGNATURE_LENGTH, threshold),
        )
        num_trees = 1
        while match_probs @ miss_probs**num_trees > 1 - recall:
            num_trees += 1
        return cls(threshold, num_trees, min_matches)

    def descend(
        self, signatures: np.ndarray, nodes: np.ndarray, num_trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each set's node into `num_trees` trees of depth `NUM_STEPS`. Return each leaf's set index and node id.

        A node samples `1 / threshold` signature positions on average, based on a hash of its path, and routes
        each set to one child per position, keyed by the set's MinHash value there. A pair at the threshold thus
        shares one path on average, while the shared paths of less similar pairs decay geometrically with depth.
        """
        rows, child_indices = repeat_indices(np.full(len(nodes), num_trees))
        nodes = splitmix64(
            nodes.view(np.uint64)[rows] + child_indices.astype(np.uint64)
        )
        for _ in range(NUM_STEPS):
            parents, child_indices = repeat_indices(
                (1 / self.threshold + nodes / 2.0**64).astype(np.int64)
            )
            rows = rows[parents]
            branches = splitmix64(nodes[parents] + child_indices.astype(np.uint64))
            nodes = splitmix64(branches ^ signatures[rows, branches % SIGNATURE_LENGTH])
        return rows, nodes.view(np.int64)

    def promising(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the `candidates` that match `signature` in enough positions to warrant an exact comparison."""
        return (candidates == signature).sum(
            axis=1, dtype=np.uint8
        ) >= self.least_agreement


def _miss_probability(match_ratio: np.ndarray, threshold: float) -> np.ndarray:
    """Return the probability that a pair with this ratio of MinHash matches shares no path in an infinitely deep tree."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    miss_prob = np.zeros_like(match_ratio)
    for _ in range(_CONVERGENCE_ITERATIONS):
        miss_prob = miss_prob**NUM_SUBTREES
        for _ in range(NUM_STEPS):
            branch_miss_prob = 1 - match_ratio * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
    return miss_prob
