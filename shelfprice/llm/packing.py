"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents longer than the
context window are split, into full-window chunks plus a remainder. Chunks are then placed longest first,
each in the open window with the least remaining capacity that fits it.

Each task packs its own partition in pools of bounded size, which avoids shuffling token ids. Only the chunks
of the few underfilled windows are shuffled and repacked with those from other pools.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.batches import (
    Batches,
    repeat_indices,
    coalesce_batches,
    map_groups,
    lengths_to_offsets,
    slice_text_batches,
)
from shelfprice.llm.documents import doc_id, text_or_empty
from shelfprice.llm.tokenizing import TOKEN_DTYPE, Encoder
from shelfprice.scaling.workspace import materialize

POOL_TOKENS = 1 << 22

# Windows below this fill ratio after the first pass are repacked.
_MIN_FILL_RATIO = 0.98
# Broadcast up to 32 MB of per-shard sequence offsets to avoid shuffling all token ids.
_MAX_BROADCAST_SHARDS = 2_000_000
_PIECE_SCHEMA = "doc_id long, order string, start long, length long, doc_tokens long, ids binary, window long, offset long"


class WindowCapacityTree:
    """Segment tree of open windows indexed by remaining capacity. Each node stores the maximum of its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, window: int, remaining: int) -> None:
        """Add a window with `remaining` tokens of free capacity."""
        self._with_room.setdefault(remaining, []).append(window)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` tokens and return it with its remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        window = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return window, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = value
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based window index and offset in that window. Lengths must be 1 to `capacity`."""
    windows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = WindowCapacityTree(capacity)
    num_windows = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk, length in zip(longest_first.tolist(), lengths[longest_first].tolist()):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[chunk], offsets[chunk] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return windows, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    order: Column | None = None,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`), append `end_id`, and pack into sequences of at most `window` tokens.

    Returns one row per chunk: `doc_id`, its `start` in the document, `length`, `doc_tokens`, `sequence_id`,
    its `offset` in the sequence, and `ids` as little-endian unsigned 32-bit integers. Every token belongs to
    exactly one chunk, and sequences have no gaps. Sequences are numbered from 0, partition by partition. If the
    string column `order` is given, the partitions of `docs` are ordered by their minimum value of it.

    A null or blank text produces only `end_id`, and a long text is split into as many chunks as needed. Chunks
    of equal length are placed in row order. Duplicate rows are each packed, and null ids are passed through.
    Other columns are ignored, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    pack = partial(
        _pack_partition,
        encoder=encoder,
        end_id=end_id,
        capacity=window,
        pool_tokens=pool_tokens,
    )
    texts = docs.select(
        doc_id(),
        (F.lit("") if order is None else order).alias("order"),
        text_or_empty(),
    )
    packed = texts.mapInArrow(pack, _PIECE_SCHEMA).withColumn(
        "shard", F.spark_partition_id().cast("long")
    )
    packed = materialize(packed, large_rows=True)

    unassigned = packed.filter(F.col("window").isNull()).drop("window", "offset")
    num_pools = math.ceil(
        (unassigned.agg(F.sum("length")).first()[0] or 1) / pool_tokens
    )
    # Use negative shard ids to avoid collisions with the first-pass shards.
    pooled = unassigned.withColumn(
        "shard", -1 - F.pmod(F.xxhash64("shard", "doc_id", "length"), F.lit(num_pools))
    )
    repacked = map_groups(
        pooled,
        "shard",
        partial(_repack_pool, capacity=window),
        f"{_PIECE_SCHEMA}, shard long",
    )
    return _assign_sequence_ids(
        packed.filter(F.col("window").isNotNull()).unionByName(
            materialize(repacked, large_rows=True)
        )
    )


def build_training_sequences(
    chunks: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's chunks and return `sequence_id`, `tokens` (the unpadded length) and `ids`.

    Sequences are padded to `window` with `pad_id`, unless their length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), concatenated.alias("ids")
    )
    padded = F.rpad(
        "ids",
        window * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("tokens") == 1, F.col("ids")).otherwise(padded)
    )


def _assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Convert per-shard window indices to consecutive global sequence ids. There is one shard per task or repack pool."""
    shards = chunks.groupBy("shard").agg(
        (F.max("window") + 1).alias("windows"), F.min("order").alias("order")
    )
    cumulative_spec = Window.orderBy(F.col("shard") < 0, "order", "shard")
    first_window = (F.sum("windows").over(cumulative_spec) - F.col("windows")).alias(
        "first_window"
    )
    shard_offsets = materialize(shards.select("shard", first_window))
    sequence_id = (F.col("first_window") + F.col("window")).alias("sequence_id")
    joined = chunks.join(
        (
            F.broadcast(shard_offsets)
            if shard_offsets.count() <= _MAX_BROADCAST_SHARDS
            else shard_offsets
        ),
        "shard",
    )
    return joined.select(
        "doc_id", "start", "length", "doc_tokens", sequence_id, "offset", "ids"
    )


def _tokenize_and_chunk(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int
) -> pa.RecordBatch:
    """Tokenize documents and split each into full-window chunks plus a remainder."""
    offsets, ids = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    rows, chunk_indices = repeat_indices(-(-doc_lengths // capacity))
    starts = chunk_indices * capacity
    lengths = np.minimum(doc_lengths[rows] - starts, capacity)
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "order": batch["order"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[rows],
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
        }
    )


def _pack_partition(
    batches: Batches, encoder: Broadcast, end_id: int, capacity: int, pool_tokens: int
) -> Batches:
    """Pack a partition one pool at a time, numbering windows consecutively and setting underfilled ones to null."""
    chunks = (
        _tokenize_and_chunk(batch, encoder.value, end_id, capacity)
        for batch in slice_text_batches(batches, 2 << 20)
    )
    num_filled = 0
    for pool in coalesce_batches(chunks, pool_tokens * TOKEN_DTYPE.itemsize):
        lengths = pool["length"].to_numpy()
        windows, offsets = best_fit_decreasing(lengths, capacity)
        is_filled = np.bincount(windows, lengths) >= _MIN_FILL_RATIO * capacity
        window_ids = pa.array(
            (num_filled + np.cumsum(is_filled) - 1)[windows], mask=~is_filled[windows]
        )
        num_filled += is_filled.sum()
        yield pool.append_column("window", window_ids).append_column(
            "offset", pa.array(offsets)
        )


def _repack_pool(pool: pa.RecordBatch, capacity: int) -> Batches:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids")])
    windows, offsets = best_fit_decreasing(pool["length"].to_numpy(), capacity)
    packed = pool.drop_columns("shard").append_column("window", pa.array(windows))
    yield packed.append_column("offset", pa.array(offsets)).append_column(
        "shard", pool["shard"]
    )
