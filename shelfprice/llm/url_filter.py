"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form a
contiguous interval in sort order. Rules and URLs are therefore range-partitioned on the same bounds,
sorted together, and scanned once with a stack of the active nested rules. The first pass finds the rule
hosts that match each URL, and the second finds the rules for those hosts that match its path. Neither side
is broadcast, and the stack depth is bounded by the key length.
"""

from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfprice.llm.batches import Batches, repeat_indices
from shelfprice.llm.documents import lower_ascii, url_host, url_path
from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.scaling.workspace import keeps_only_result, materialize

VERDICTS = ("allow", "block")

_SAMPLES_PER_RANGE = 30
_MAX_BOUND_BYTES = 2048
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


@keeps_only_result
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Match `pages` (`page_id`, `url`) against `rules` (`host`, `path`, `verdict`), which may be of any size.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    (host plus path) wins. Ties are broken by the longer host, then in favour of `block`. Returns one row per row
    of `pages`: `page_id`, `host`, `path`, the matching `rule` or null, and its `verdict` or else `default`.

    A URL that is null or has no `://` has an empty host and path, and matches no rule. A port is treated as
    part of the host. Rules without a host or a valid verdict are ignored, and a null path matches any path. Null
    and duplicate ids are passed through, other columns are ignored, and either table may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = F.col("url")
    row_id = F.monotonically_increasing_id().alias("row")
    urls = materialize(
        pages.select(
            row_id, "page_id", url_host(url).alias("host"), url_path(url).alias("path")
        )
    )
    rules = materialize(_deduplicate_rules(rules))

    host, path = F.col("host"), F.col("path")
    host_matches = prefix_join(
        urls.select(
            _host_key(host).alias("key"), F.struct("row", "path").alias("point")
        ),
        rules.select(_host_key(host).alias("key"), host.alias("prefix")).distinct(),
    )
    candidates = materialize(
        host_matches.select("point.*", F.col("prefix").alias("host"))
    )
    rule_name = F.concat(host, path)
    precedence = F.struct(
        F.length(rule_name).alias("size"),
        F.length(host).alias("depth"),
        "verdict",
        rule_name.alias("rule"),
    )
    path_matches = prefix_join(
        candidates.select(
            _path_key(host, path).alias("key"), F.col("row").alias("point")
        ),
        rules.select(_path_key(host, path).alias("key"), precedence.alias("prefix")),
    )
    best_matches = path_matches.groupBy(F.col("point").alias("row")).agg(
        F.max("prefix").alias("winner")
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, "row", "left").select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each (`key`, `point`) to every (`key`, `prefix`) whose key is a prefix of its own, returning (`point`, `prefix`).

    Points and prefix keys must each be distinct and non-null. Keys are salted with a hash of the point
    for range partitioning, so the points of a hot key are spread across as many partitions as needed.
    """
    num_partitions = get_parallelism(points.sparkSession)
    events = points.unionByName(prefixes, allowMissingColumns=True).withColumn(
        "key", F.col("key").cast("binary")
    )
    salted_events = events.withColumn(
        "position", F.concat("key", F.hex(F.xxhash64("point")).cast("binary"))
    )
    assign_ranges = partial(
        _assign_ranges, bounds=_compute_range_bounds(salted_events, num_partitions)
    )
    assigned_events = salted_events.mapInArrow(
        assign_ranges, StructType(list(events.schema)).add("range", "integer")
    )
    sorted_events = assigned_events.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("key", F.col("point").isNotNull())
    schema = StructType([events.schema["point"]]).add(
        "open", ArrayType(events.schema["prefix"].dataType)
    )
    return sorted_events.mapInArrow(_sweep_range, schema).select(
        "point", F.explode("open").alias("prefix")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    group_keys = lower_ascii(F.col("host")).alias("host"), F.coalesce(
        "path", F.lit("")
    ).alias("path")
    return valid_rules.groupBy(*group_keys).agg(F.max("verdict").alias("verdict"))


def _host_key(host: Column) -> Column:
    """Turn `www.example.net` into `net.example.www.`. The last dot keeps `net` from enclosing `network`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host: Column, path: Column) -> Column:
    return F.concat(_host_key(host), F.lit("#"), path)


def _compute_range_bounds(salted_events: DataFrame, num_partitions: int) -> list[bytes]:
    """Return up to `num_partitions - 1` bounds that split the rows evenly. Poor bounds never affect correctness."""
    sample_size = num_partitions * _SAMPLES_PER_RANGE
    sample = salted_events.select(F.substring("position", 1, _MAX_BOUND_BYTES)).sample(
        sample_size / max(salted_events.count(), sample_size), 0
    )
    salted_keys = sorted(sample.toArrow().column(0).to_pylist())
    return (
        sorted(
            {
                salted_keys[len(salted_keys) * i // num_partitions]
                for i in range(1, num_partitions)
            }
        )
        if salted_keys
        else []
    )


def _assign_ranges(batches: Batches, bounds: list[bytes]) -> Batches:
    """Assign each point to its range partition, and replicate each prefix to every partition its interval overlaps."""
    for batch in batches:
        keys, salted_keys = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("key", "position")
        )
        intervals = [
            (salted_key, salted_key) if is_point else (key, key + _UPPER_BOUND_SENTINEL)
            for key, salted_key, is_point in zip(keys, salted_keys, _is_point(batch))
        ]
        first_range, last_range = np.array(
            [
                (bisect_right(bounds, low), bisect_right(bounds, high))
                for low, high in intervals
            ]
        ).T
        rows, offsets = repeat_indices(last_range - first_range + 1)
        yield batch.drop_columns("position").take(rows).append_column(
            "range", pa.array(first_range[rows] + offsets, "int32")
        )


def _sweep_range(batches: Batches) -> Batches:
    """Scan one partition in key order, and yield each matched point with its list of matching prefixes."""
    stack = []
    for batch in batches:
        rows, matches, prefixes = [], [], batch["prefix"]
        for row, (key, is_point) in enumerate(
            zip(batch["key"].to_numpy(zero_copy_only=False), _is_point(batch))
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_point:
                stack.append((key, prefixes[row].as_py()))
            elif stack:
                rows.append(row)
                matches.append([prefix for _, prefix in stack])
        if rows:
            match_array = pa.array(matches, pa.list_(prefixes.type))
            yield pa.record_batch(
                {"point": batch["point"].take(rows), "open": match_array}
            )


def _is_point(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].is_valid().to_numpy(zero_copy_only=False)
