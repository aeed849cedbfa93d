"""Exact deduplication by a tree merge of sorted digest runs.

Every text is reduced to a fixed-width entry, and each partition sorts its entries into runs. Partition
ids are written in a radix of at most `fan_in`. In each shuffle round, partitions whose ids differ in one
digit exchange runs, and each keeps the digests whose final partition matches it in that digit. Every
digest range is thus merged along its own binomial tree, with a different root, which keeps partitions
balanced. Duplicates are combined at every level to avoid skew: a text with a billion copies produces
only one output entry per partition.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.batches import (
    Batches,
    runs,
    splitmix64,
    iter_sorted_groups,
    binary_to_numpy,
)
from shelfprice.llm.documents import (
    WHITE_SPACE,
    doc_key,
    filter_kept_documents,
    text_or_empty,
)
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.scaling.workspace import keeps_only_result, materialize

ENTRIES_PER_PARTITION = 1_000_000

_DIGEST_BYTES = 32
_FINGERPRINT_DTYPE = np.dtype(f"V{_DIGEST_BYTES + 8 + 4}")
_SIGN_BIT = np.uint64(1 << 63)
# Fields are big-endian and unsigned, so a bytewise sort puts the row to keep first in each duplicate group.
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", _FINGERPRINT_DTYPE),
        ("shortness", ">u4"),
        ("unnamed", "?"),
        ("doc_id", ">u8"),
        ("row", ">u8"),
        ("copies", ">u8"),
    ]
)
_RUN_SCHEMA = "partition int, run binary"
_GROUP_SCHEMA = "identity binary, keep_id long, keep_row long, group_size long"


@keeps_only_result
def exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and mark one row per group as kept.

    Returns one row per row of `docs`: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` of the
    text without whitespace, and `doc_key`. The row with the most code points is kept, with ties broken by
    the smallest id. Every merge verifies SHA-256 matches against the length and a second, independent
    hash. `fan_in` limits how many partitions exchange runs with each other in one shuffle round.

    Null text is treated as empty, and texts are hashed in full regardless of length. Null ids sort last in
    ties. Duplicate rows all count toward `group_size`, and only one of them is kept. Other columns are
    ignored, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("An exchange needs at least two partitions.")
    normalized_text = F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")
    texts = docs.select(
        doc_key(),
        F.length(text_or_empty()).alias("code_points"),
        normalized_text.alias("bare"),
    )
    fingerprint = _fingerprint(F.col("bare")).alias("identity")
    row_id = F.monotonically_increasing_id().alias("row")
    entries = materialize(
        texts.select("doc_key.doc_id", "doc_key", "code_points", fingerprint, row_id)
    )
    is_unique = F.col("group_size").isNull()
    return lookup_join(
        entries, _find_duplicate_groups(entries, fan_in), ["identity"], "left"
    ).select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex(F.substring("identity", 1, _DIGEST_BYTES))).alias("text_sha256"),
        "doc_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `exact_duplicates` keeps, with all their columns."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def _fingerprint(text: Column) -> Column:
    parts = (
        F.sha2(text, 256),
        F.lpad(F.hex(F.xxhash64(text)), 16, "0"),
        F.lpad(F.hex(F.octet_length(text)), 8, "0"),
    )
    return F.unhex(F.concat(*parts))


def _find_duplicate_groups(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return the row to keep and the row count for each fingerprint that occurs more than once."""
    min_partitions = max(
        2,
        get_parallelism(entries.sparkSession),
        math.ceil(entries.count() / ENTRIES_PER_PARTITION),
    )
    num_rounds = math.ceil(math.log(min_partitions, fan_in))
    radix = min(fan_in, math.ceil(min_partitions ** (1 / num_rounds)))
    partitions = radix**num_rounds

    current_df = entries.drop("doc_key")
    read_runs = partial(_build_initial_runs, partitions=partitions)
    for digit in reversed(range(num_rounds)):
        route_fn = partial(
            _route_runs,
            holdings=read_runs,
            partitions=partitions,
            radix=radix,
            place=radix**digit,
        )
        current_df = (
            current_df.mapInArrow(route_fn, _RUN_SCHEMA)
            .repartitionById(partitions, "partition")
            .sortWithinPartitions("partition")
        )
        read_runs = _merge_partition_runs
    return current_df.mapInArrow(_emit_duplicate_groups, _GROUP_SCHEMA)


def _build_initial_runs(batches: Batches, partitions: int):
    """Yield a leaf partition id and a sorted, deduplicated run for each batch of entries."""
    for batch in batches:
        entries = np.empty(batch.num_rows, _ENTRY_DTYPE)
        entries["identity"] = binary_to_numpy(batch["identity"], _FINGERPRINT_DTYPE)
        entries["shortness"] = ~batch["code_points"].to_numpy().view(np.uint32)
        entries["unnamed"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["doc_id"] = (
            batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
        )
        entries["row"] = batch["row"].to_numpy()
        entries["copies"] = 1
        yield int(splitmix64(entries["row"][:1])[0]) % partitions, _merge_runs(entries)


def _merge_partition_runs(batches: Batches):
    """Merge the runs routed to each partition and yield (partition id, merged run) pairs."""
    for group in iter_sorted_groups(batches, "partition"):
        yield group["partition"][0].as_py(), _merge_runs(
            binary_to_numpy(group["run"], _ENTRY_DTYPE)
        )


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs, keeping the top-ranked entry per fingerprint and summing `copies`.

    NumPy's stable sort of byte strings is a natural merge sort, so it merges sorted runs without re-sorting them.
    """
    merged = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    group_starts = np.flatnonzero(
        np.concatenate([[True], merged["identity"][1:] != merged["identity"][:-1]])
    )
    deduplicated = merged[group_starts]
    deduplicated["copies"] = np.add.reduceat(merged["copies"], group_starts)
    return deduplicated


def _route_runs(
    batches: Batches, holdings, partitions: int, radix: int, place: int
) -> Batches:
    """Split each run from `holdings` by target partition for one shuffle round.

    The target is the current partition id with the digit at place value `place` taken from the digest's final partition.
    """
    for partition, run in holdings(batches):
        digest_prefixes = np.ndarray(
            len(run), ">u4", run, strides=_ENTRY_DTYPE.itemsize
        ).astype(np.int64)
        digits = (digest_prefixes * partitions >> 32) // place % radix
        targets = partition + (digits - partition // place % radix) * place
        bounds = list(runs(targets))
        partition_ids = pa.array([targets[start] for start, _ in bounds], pa.int32())
        yield pa.record_batch(
            {
                "partition": partition_ids,
                "run": [run[start:stop].tobytes() for start, stop in bounds],
            }
        )


def _emit_duplicate_groups(batches: Batches) -> Batches:
    for _, run in _merge_partition_runs(batches):
        duplicates = run[run["copies"] > 1]
        yield pa.record_batch(
            {
                "identity": pa.array(duplicates["identity"].tolist(), pa.binary()),
                "keep_id": pa.array(
                    (duplicates["doc_id"] ^ _SIGN_BIT).view(np.int64),
                    mask=duplicates["unnamed"].copy(),
                ),
                "keep_row": duplicates["row"].astype(np.int64),
                "group_size": duplicates["copies"].astype(np.int64),
            }
        )
