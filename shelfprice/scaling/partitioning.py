"""Partitioning and query plan helpers that control where and how often expensive expressions are evaluated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "Union"}


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage: the greater of the core count and the shuffle partition count.

    Spark's default of 200 partitions is ignored in local mode. It applies on a cluster, which may still scale up.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
        return sc.defaultParallelism
    return max(int(spark.conf.get(conf_key)), sc.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition rows by `keys` before a step with a high fan-out.

    AQE coalesces partitions by input size, which would leave such a step with too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size statistic for `df`: the file size for a table scan, otherwise an estimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_narrow_scan(df: DataFrame) -> bool:
    """Return whether `df` is only table scans and narrow transformations, with no join, shuffle or Python step."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        if children.size() and node.nodeName() not in _NARROW_PLAN_NODES:
            return False
        stack += [children.apply(i) for i in range(children.size())]
    return True


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns while blocking predicate pushdown, so downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    triples the cost of text parsing. It does not push filters through a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    return df.select(*passthrough_cols, F.inline(F.array(computed_struct)))
