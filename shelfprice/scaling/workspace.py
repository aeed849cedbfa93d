"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfprice.storage import OwnedFolder

# Use 4 MB row groups with frequent size checks, so that even a few large rows can be split across tasks.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}

_scratch_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`. Only a one-machine session may leave it unset and get a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfprice-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Write tables materialized inside the block to a new scratch folder, and delete it on exit."""
    folder = OwnedFolder(spark, new_shared_path(spark, "scratch"))
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch` block ends or, outside one, at application exit."""
    folder = _scratch_folder.get()
    if folder is None:
        folder = OwnedFolder(spark, new_shared_path(spark, "scratch"))
        folder.remove_at_exit()
    return f"{folder.path}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, but also preserves column pruning and gives the
    optimizer the table's actual size, so that join planning does not rely on an estimate. Set
    `large_rows` when rows contain whole files or large file chunks.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**(_LARGE_ROW_OPTIONS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark)
        with scratch(spark):
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
