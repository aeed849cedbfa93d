"""File system utilities for cluster storage, independent of URI scheme.

PySpark has no file system API of its own. The driver uses Hadoop's, so that it sees exactly what
Spark's readers and writers see. Python workers have no access to the JVM and use PyArrow's.
"""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves to the same location on every executor."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `qualify_path` to a PyArrow file system and path, for use on executors."""
    scheme, remainder = uri.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(remainder, safe='/:@')}"
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class OwnedFolder:
    """A directory owned by this run. The path must not exist yet, so cleanup cannot delete pre-existing data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
