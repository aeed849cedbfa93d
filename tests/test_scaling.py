"""Tests that skew-handling utilities match their naive equivalents and distribute work across tasks."""

import os
import random
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfprice.scaling.components import connected_components
from shelfprice.scaling.joins import fits_broadcast, lookup_join
from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.scaling.ranking import top_n_per_group, forward_fill
from shelfprice.scaling.workspace import (
    keeps_only_result,
    materialize,
    scratch,
    get_shared_folder,
)
from tests.support.builders import june_datetime
from tests.support.frames import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, half with key 0 and a few with a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 != 0, F.col("id") % 40)
    return materialize(spark.range(3000).select(key.alias("key"), "id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")], "key bigint, tag string"
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, rows_per_slice=100)
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, without_broadcasts, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = lookup_join(
        skewed, spark.range(40).toDF("key"), ["key"], rows_per_slice=100
    )
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    hot_key_counts = Counter(row.task for row in key_partitions if row.key == 0)
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_small_lookup_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed, spark.range(5).toDF("key"), ["key"])
    )


def test_size_estimate_does_not_add_broadcast_hint(spark, skewed):
    underestimated_df = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(0), F.lit(1_000_000))).alias("key"))
        .distinct()
    )
    assert fits_broadcast(underestimated_df)
    assert (
        "Hint"
        not in lookup_join(skewed, underestimated_df, ["key"])
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_hot_key_detection_does_not_evaluate_derived_facts(spark, without_broadcasts):
    failing_df = (
        spark.range(10**7)
        .repartition(2)
        .withColumn("key", F.raise_error("computed too early").cast("long"))
    )
    assert "_salt" not in get_query_plan(
        lookup_join(failing_df, spark.range(5).toDF("key"), ["key"])
    )


def test_keeps_only_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @keeps_only_result
    def double_ids(df):
        materialized_df = materialize(df)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.select((F.col("id") * 2).alias("id"))

    assert_same_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert intermediate_files and not any(
        os.path.exists(file.removeprefix("file://")) for file in intermediate_files
    )


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("8000b", True), ("7999", False), ("8KB", True), ("7k", False)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, threshold, fits):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert fits_broadcast(spark.range(1000)) is fits


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("limit", [0, 3, 1200, None])
def test_top_n_per_group(skewed, limit):
    rank_by_key, expected = Counter(), []
    for key, row_id in sorted(skewed.collect(), key=lambda row: -row.id):
        rank_by_key[key] += 1
        if limit is None or rank_by_key[key] <= limit:
            expected.append((key, row_id, rank_by_key[key]))
    assert_same_rows(top_n_per_group(skewed, ["key"], [F.desc("id")], limit), expected)


@pytest.mark.parametrize("include_current", [True, False])
def test_forward_fill_crosses_hour_boundaries(spark, include_current):
    rng = random.Random(3)
    timestamps = sorted(
        june_datetime(1) + timedelta(minutes=25 * rng.randrange(150))
        for _ in range(200)
    )
    events = [
        (rng.randrange(3), timestamp, seq, rng.choice([None, None, -seq]))
        for seq, timestamp in enumerate(timestamps)
    ]
    latest_by_key, expected = {}, []
    for key, timestamp, seq, value in events:
        previous = latest_by_key.get(key)
        latest_by_key[key] = previous if value is None else value
        expected.append(
            (
                key,
                timestamp,
                seq,
                value,
                latest_by_key[key] if include_current else previous,
            )
        )
    events_df = spark.createDataFrame(
        events, "key int, moment timestamp_ntz, number int, value int"
    )
    filled_df = forward_fill(
        events_df,
        ["key"],
        ["moment", "number"],
        F.col("value"),
        "latest",
        include_current,
    )
    assert_same_rows(filled_df, expected)


@pytest.mark.parametrize("chunk_size", [1, 25, 1000])
def test_connected_components_on_path_and_star_graphs(spark, chunk_size):
    path = random.Random(5).sample(range(100, 220), 120)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    expected = [
        *((node, 100) for node in range(101, 220)),
        *((node, 10) for node in [*range(11, 40), 50]),
        (2, 1),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), chunk_size),
        expected,
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch(spark):
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        path = file.removeprefix("file://")
        assert path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.exists(path)
        raise ZeroDivisionError
    assert not os.path.exists(path)
    assert os.path.isdir(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "cores", "tasks"),
    [("local[2]", 2, 2), ("yarn", 2, 200), ("yarn", 4000, 4000)],
)
def test_parallelism_has_lower_bound_on_cluster(spark, master, cores, tasks):
    default_conf = spark.newSession().conf
    default_conf.unset("spark.sql.shuffle.partitions")
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    assert (
        get_parallelism(SimpleNamespace(sparkContext=context, conf=default_conf))
        == tasks
    )
