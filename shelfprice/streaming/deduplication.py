"""Skew-tolerant deduplication of redelivered rows in a stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on `id_column`. Rows with the same ID must be exact duplicates.

    Unlike batch deduplication, streaming deduplication shuffles every duplicate of a row to one task. A logger
    that keeps resending one row could overload that task, so each Arrow batch is deduplicated before the shuffle.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
