"""Tests that streams match a single-batch run despite out-of-order data, small batches, crashes and restarts."""

import random
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfprice.jobs import archive_load
from shelfprice.plans import streams
from shelfprice.sinks.versioned import AppendTables
from shelfprice.streaming import job
from shelfprice.streaming.deduplication import deduplicate_stream
from shelfprice.streaming.deliveries import SnapshotRefresh
from shelfprice.streaming.revision import History
from tests.support.awkward_tables import write_table
from tests.support.builders import make_daily_archive, june_datetime, make_raw_rows
from tests.support.by_hand import Archive
from tests.support.frames import assert_same_rows, to_sorted_rows, read_table_rows

STREAM_SOURCE_TABLES = {
    streams.snapshot_refresh_stream: "feed_archives",
    streams.stream_stage_files: "feed_files",
    streams.stream_store_files: "feed_files",
    streams.stream_current_prices: "raw_productos",
    streams.stream_reject_monitor: "raw_productos",
    streams.stream_price_changes: "raw_productos",
    streams.stream_barcode_answers: "barcode_requests",
    streams.stream_trending_barcodes: "barcode_requests",
    streams.stream_session_baskets: "barcode_requests",
}


def crash_at_commit(patch, root, after_commit):
    """Patch commits to the tables at `root` to raise, either just before or just after they take effect."""
    original_commit = AppendTables.commit

    def failing_commit(tables, version, label):
        if after_commit or tables.root != root:
            original_commit(tables, version, label)
        if tables.root == root:
            raise RuntimeError("crashed on purpose")

    patch.setattr(AppendTables, "commit", failing_commit)


@pytest.mark.parametrize(
    "query", STREAM_SOURCE_TABLES, ids=lambda query: query.__name__
)
def test_result_is_unaffected_by_out_of_order_data_and_crashes(
    spark, awkward_dir, tmp_path, target, monkeypatch, query
):
    monkeypatch.setattr(job, "MAX_VERSIONS", 1)
    for name in ("productos", "comercios"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    source_table = pq.read_table(f"{awkward_dir}/{STREAM_SOURCE_TABLES[query]}.parquet")
    shuffled_indices = random.Random(4).sample(
        range(len(source_table)), len(source_table)
    )
    source_dir = tmp_path / f"{STREAM_SOURCE_TABLES[query]}.parquet"
    source_dir.mkdir()

    for batch_index, after_commit in enumerate([False, True]):
        pq.write_table(
            source_table.take(shuffled_indices[batch_index::3]),
            source_dir / f"{batch_index}.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed on purpose"
        ):
            crash_at_commit(patch, target, after_commit)
            query(spark, str(tmp_path), target)
        query(spark, str(tmp_path), target)
    pq.write_table(
        source_table.take(shuffled_indices[2::3]), source_dir / "last.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path), target), query(spark, awkward_dir))


def test_hot_key_duplicates_are_dropped_before_stateful_operator(spark, tmp_path):
    log_df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS request_id"
    )
    log_df.write.parquet(str(tmp_path / "log"))
    deduplicated_df = deduplicate_stream(
        spark.readStream.schema(log_df.schema).parquet(str(tmp_path / "log")),
        "request_id",
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.start(str(tmp_path / "once"), format="parquet")
    query.awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "once")), log_df.distinct())
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_snapshot_refresh_skips_processed_archives_and_reports_unreadable_ones(
    spark, awkward_dir, target
):
    for _ in range(2):
        streams.snapshot_refresh_stream(spark, awkward_dir, target)
    refresh = SnapshotRefresh(spark, target)
    assert len(refresh.tables.commits()) == 1
    archives = map(Archive, read_table_rows(awkward_dir, "feed_archives"))
    expected = [
        (archive.id, archive.market, archive.landed_at)
        for archive in archives
        if not archive.readable
    ]
    assert_same_rows(refresh.failures.read("unreadable"), expected)


def test_stream_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streams.stream_store_files(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a function that writes rows to a new source file, runs the streaming query and returns its result."""
    for name in ("productos", "comercios"):
        write_table(tmp_path / f"{name}.parquet", name, [])

    def append_and_run(query, rows, to=target):
        source_dir = tmp_path / f"{STREAM_SOURCE_TABLES[query]}.parquet"
        source_dir.mkdir(exist_ok=True)
        write_table(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            STREAM_SOURCE_TABLES[query],
            rows,
        )
        return to_sorted_rows(query(spark, str(tmp_path), to))

    return append_and_run


@pytest.fixture
def days_read(monkeypatch):
    """Record the days of June that streams read from the fact history."""
    recorded_days = set()
    original_read_days = History.read_days

    def spy_read_days(history, days, before):
        recorded_days.update(day.day for day in days)
        return original_read_days(history, days, before)

    monkeypatch.setattr(History, "read_days", spy_read_days)
    return recorded_days


def test_small_batch_reads_history_only_for_affected_days(deliver, days_read):
    history_rows = [
        row
        for day in range(1, 30)
        for row in make_raw_rows(f"file {day}", day, ["9|1|7|5|a"])
    ]
    deliver(streams.stream_reject_monitor, history_rows)
    counts = deliver(
        streams.stream_reject_monitor,
        make_raw_rows("file 9", 9, ["9|1|7|5|a", "9|1|7||a"]),
    )
    assert days_read == {9}
    assert len(counts) == 30 and counts[8:10] == [
        (june_datetime(9, 12), "sin_precio", 1, 0.5),
        (june_datetime(9, 12), "valid", 1, 0.5),
    ]


def test_price_alert_lookback_stops_at_previous_price(deliver, days_read):
    def run_price_alerts(day, *lines):
        alerts = deliver(
            streams.stream_price_changes, make_raw_rows(f"late {day}", day, lines)
        )
        return [
            (barcode, change_date.day, previous_date.day)
            for _, _, barcode, change_date, previous_date, *_ in alerts
        ]

    history_rows = [
        row
        for day in range(1, 29)
        for row in make_raw_rows(f"file {day}", day, ["9|1|daily|5|a"])
    ]
    deliver(
        streams.stream_price_changes,
        history_rows + make_raw_rows("once", 2, ["9|1|rare|5|a"]),
    )
    assert run_price_alerts(29, "9|1|daily|9|a", "9|1|new|9|a") == [("daily", 29, 28)]
    assert days_read == {27, 28, 29}
    assert run_price_alerts(30, "9|1|rare|9|a") == [("daily", 29, 28), ("rare", 30, 2)]
    assert run_price_alerts(15, "9|1|rare|9|a") == [("daily", 29, 28), ("rare", 15, 2)]


def test_sessionization_reads_earlier_days_only_when_session_spans_midnight(
    deliver, days_read
):
    def run_sessionization(*timestamps):
        scans = [
            (int(timestamp.strftime("%d%H%M")), timestamp, timestamp, 1, "7")
            for timestamp in timestamps
        ]
        return [
            row[1:4]
            for row in deliver(streams.stream_session_baskets, scans)
            if row[1].date() > date(2025, 6, 27)
        ]

    run_sessionization(
        *(june_datetime(day, 12) for day in range(1, 28)), june_datetime(28, 23, 50)
    )
    assert run_sessionization(june_datetime(29, 0, 45)) == [
        (june_datetime(28, 23, 50),) * 2 + (1,),
        (june_datetime(29, 0, 45),) * 2 + (1,),
    ]
    assert days_read == {29}
    assert run_sessionization(june_datetime(29, 0, 20)) == [
        (june_datetime(28, 23, 50), june_datetime(29, 0, 45), 3)
    ]
    assert days_read == {27, 28, 29}


def test_tables_reject_missing_or_mismatched_checkpoint(deliver, tmp_path, target):
    query = streams.stream_current_prices
    other_target = str(tmp_path / "other")
    copied_target = str(tmp_path / "copy")
    deliver(query, make_raw_rows("first", 1, ["9|1|7|5|a"]), to=other_target)
    deliver(query, make_raw_rows("second", 1, ["9|1|8|5|a"]))
    shutil.copytree(target, copied_target, ignore=shutil.ignore_patterns("_checkpoint"))
    with pytest.raises(job.ForeignCheckpointError):
        deliver(query, make_raw_rows("third", 1, ["9|1|9|5|a"]), to=copied_target)
    shutil.copytree(f"{other_target}/_checkpoint", f"{copied_target}/_checkpoint")
    with pytest.raises(StreamingQueryException, match="belong to another checkpoint"):
        deliver(query, [], to=copied_target)


def test_only_latest_archive_per_market_is_unpacked(deliver, monkeypatch):
    unpacked_ids = []
    original_unpack = archive_load.unpack

    def spy_unpack(archives_df, inspected_df):
        unpacked_ids.extend(row.archive_id for row in inspected_df.collect())
        return original_unpack(archives_df, inspected_df)

    monkeypatch.setattr(archive_load, "unpack", spy_unpack)
    archive_rows = [
        (
            day,
            1,
            "lunes",
            june_datetime(day),
            make_daily_archive(f"2025-06-0{day}", ["9|1|7|5|a|"]),
        )
        for day in (1, 3, 2)
    ]
    deliver(streams.snapshot_refresh_stream, archive_rows[:2])
    deliver(streams.snapshot_refresh_stream, archive_rows[2:])
    assert unpacked_ids == [3]


def test_watch_reports_each_empty_or_invalid_file_once(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    refresh = SnapshotRefresh(spark, target)
    for market_id, content in enumerate([b"", b"deliberately not a ZIP"], 1):
        (landing_dir / f"market_id={market_id}").mkdir(parents=True)
        (landing_dir / f"market_id={market_id}" / "feed.zip").write_bytes(content)
        refresh.watch(str(landing_dir)).awaitTermination()
        assert (
            to_sorted_rows(refresh.failures.read("unreadable").select("market_id"))
            == [(1,), (2,)][:market_id]
        )
