"""Restore feed files stored in a table to a landing folder for ingestion."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.storage import create_folder, resolve_filesystem, qualify_path


def land_files(
    files_df: DataFrame, id_column: str, file_name: str, folder: str
) -> None:
    """Write each row's `content` to `<folder>/<id_column>=<id>/<file_name>` directly from the executors."""
    uri = qualify_path(files_df.sparkSession, folder)
    create_folder(files_df.sparkSession, uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                partition_dir = posixpath.join(root, f"{id_column}={file_id}")
                file_system.create_dir(partition_dir)
                # Write to a hidden temp file and rename it, so failed or retried tasks never expose a partial file.
                temp_path = posixpath.join(partition_dir, f".{uuid.uuid4().hex}")
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, posixpath.join(partition_dir, file_name))
            yield batch.select([id_column])

    written_ids = files_df.select(id_column, "content").mapInArrow(
        write_partition, f"{id_column} bigint"
    )
    written_ids.write.format("noop").mode("append").save()
