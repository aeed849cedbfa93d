"""Arrow and NumPy helpers for the steps that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfprice.scaling.partitioning import repartition_by_keys

Batches = Iterator[pa.RecordBatch]

_OUTPUT_BATCH_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts. Text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def owners(self) -> np.ndarray:
        """Return the number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in turn."""
        return hash_strings(self.distinct.to_numpy(zero_copy_only=False))[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lists.offsets.to_numpy()
    # White space at either end of a text leaves an empty string, which is no word.
    gaps = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        offsets - np.searchsorted(gaps, offsets),
        np.delete(codes, gaps),
        encoded.dictionary,
    )


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Return 64-bit hashes that are the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Permute unsigned 64-bit integers so that they look random. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where pieces of these lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index `counts` times, and number its repeats from 0."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - lengths_to_offsets(counts)[owners]


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for each stretch of equal neighbours."""
    if len(values):
        yield from pairwise(
            [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        )


def binary_to_numpy(column: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Read the values of a binary column, laid end to end, as one array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 20
) -> Batches:
    """Cut batches between rows, so that each slice holds about `slice_bytes` in its `text` column."""
    for batch in batches:
        for start, stop in runs(
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // slice_bytes
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch], least_bytes: int) -> Batches:
    """Join neighbouring batches until each but the last holds `least_bytes`."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to the rows of each value of the integer column `key`. The caller bounds the groups.

    Unlike `applyInArrow`, this makes no round trip to Python per group, which matters when most are tiny.
    """

    def apply(batches: Batches) -> Batches:
        return coalesce_batches(
            (
                result
                for group in iter_sorted_groups(batches, key)
                for result in function(group)
            ),
            _OUTPUT_BATCH_BYTES,
        )

    return (
        repartition_by_keys(df, key).sortWithinPartitions(key).mapInArrow(apply, schema)
    )


def iter_sorted_groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per value of the integer column `key`, by which the rows are sorted."""
    held, held_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in runs(keys):
            if held and keys[start] != held_key:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            held_key = keys[start]
    if held:
        yield pa.concat_batches(held)
