"""Daily refresh job: replace a market's served data with the weekday's archive or a downloaded one."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.jobs.archive_load import SUMMARY_COUNTS, ArchiveLoad
from shelfprice.operators.catalog import build_sorted_catalog
from shelfprice.rules import ALLOWED_CHAINS, WEEKDAY_FEEDS
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.ranking import forward_fill
from shelfprice.scaling.workspace import materialize, scratch
from shelfprice.schemas import PRODUCT_SCHEMA, STORE_SCHEMA, TABLE_SCHEMAS
from shelfprice.sinks.versioned import (
    AppendTables,
    KeyedTables,
    NotPublishedError,
    Tables,
)
from shelfprice.sources.archives import find_archives, inspect_archives
from shelfprice.sources.schedule import select_feeds
from shelfprice.storage import is_file

log = logging.getLogger(__name__)

_RUN_REPORT_SCHEMA = (
    "run_id bigint, market_id bigint, archive_id bigint, outcome string, exit_code int, "
    "served_archive_id bigint, served_stores bigint, served_products bigint"
)


def open_served_tables(spark: SparkSession, target: str) -> KeyedTables:
    """Open the served `stores` and `products` tables at `target`. `markets` records each market's current archive."""
    schemas = {
        "markets": "snapshot_date string, landed_at timestamp_ntz, stores bigint, products bigint",
        "stores": STORE_SCHEMA,
        "products": PRODUCT_SCHEMA,
    }
    keyed_schemas = {
        name: f"market_id bigint, archive_id bigint, {schema}"
        for name, schema in schemas.items()
    }
    return KeyedTables(spark, target, keyed_schemas, ["market_id"])


def read_market(
    spark: SparkSession, target: str, market_id: int
) -> tuple[DataFrame, DataFrame]:
    """Read a market's served products and stores from one snapshot, so both come from the same load."""
    tables = open_served_tables(spark, target).snapshot()
    in_market = F.col("market_id") == market_id
    if tables["markets"].filter(in_market).isEmpty():
        raise NotPublishedError(f"Market {market_id} is not served from {target}.")
    return tables["products"].filter(in_market), tables["stores"].filter(in_market)


def snapshot_date() -> Column:
    """Return an inspected archive's snapshot date as a string: its folder name, falling back to its landing date."""
    return F.coalesce("snapshot_folder", F.to_date("landed_at").cast("string")).alias(
        "snapshot_date"
    )


def serve(
    served_tables: KeyedTables,
    load: ArchiveLoad,
    market_archives: DataFrame,
    label: str,
) -> str:
    """Replace the stores and products of the given markets in one commit, and return its version.

    `market_archives` has one row per market, with the `archive_id` to publish from `load`.
    """
    market_archives = market_archives.select("market_id", "archive_id")

    def build_markets(written: Tables) -> DataFrame:
        return (
            load.summary(written)
            .join(market_archives, "archive_id", "left_semi")
            .select("*", snapshot_date())
        )

    products = build_sorted_catalog(
        lookup_join(load.candidates, market_archives, ["archive_id"]),
        within=market_archives.columns,
    )
    stores = lookup_join(load.stores, market_archives, ["archive_id"])
    return served_tables.publish(
        {"markets": build_markets, "stores": stores, "products": products}, label
    )


def download_log(spark: SparkSession, target: str) -> AppendTables:
    """Open the `downloads` table, which logs each archive passed to `refresh_downloads` and whether it was readable."""
    schema = "market_id bigint, archive_id bigint, landed_at timestamp_ntz, path string, readable boolean"
    return AppendTables(spark, f"{target}/download_log", {"downloads": schema})


def refresh_downloads(
    downloads: DataFrame, target: str, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Publish each market's latest readable archive in `downloads` (`archive_id`, `market_id`, `landed_at`, `path`).

    Only that archive is extracted. It overwrites the served data even if it is older or empty.
    Source files are left in place. Returns the rows appended to the `download_log`.
    """
    spark = downloads.sparkSession
    served_tables = open_served_tables(spark, target)
    log_tables = download_log(spark, target)
    with scratch(spark):
        inspected = materialize(inspect_archives(downloads, allowed_chains))
        latest_archive_id = F.max(F.struct("landed_at", "archive_id"))[
            "archive_id"
        ].alias("archive_id")
        market_archives = materialize(
            inspected.filter("readable").groupBy("market_id").agg(latest_archive_id)
        )
        if not market_archives.isEmpty():
            load = ArchiveLoad(
                downloads,
                inspected.join(market_archives, "archive_id", "left_semi"),
                allowed_chains,
            )
            version = serve(served_tables, load, market_archives, "download")
            if log.isEnabledFor(logging.INFO):
                summary = load.summary(
                    {
                        name: served_tables.read_version(name, version)
                        for name in ("stores", "products")
                    }
                )
                totals = summary.agg(
                    *(F.sum(name).alias(name) for name in SUMMARY_COUNTS)
                ).first()
                log.info("Refresh finished: %s", totals.asDict())
        return log_tables.read_version(
            "downloads", log_tables.publish({"downloads": inspected})
        )


def refresh_from_zip(
    spark: SparkSession,
    path: str,
    target: str,
    market_id: int = 0,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
) -> int:
    """Refresh one market from the archive at `path`. Return exit code 0, or 1 if it is missing or unreadable."""
    if is_file(spark, path):
        download = find_archives(spark, [path]).withColumn(
            "market_id", F.lit(market_id).cast("bigint")
        )
        if refresh_downloads(download, target, allowed_chains).first().readable:
            return 0
    log.error("%s is missing or unreadable. The served tables are unchanged.", path)
    return 1


def run_refreshes(
    runs: DataFrame,
    archives: DataFrame,
    target: str,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    weekday_feeds: Sequence[str] = WEEKDAY_FEEDS,
) -> DataFrame:
    """Execute a batch of refresh runs, and return each run's outcome, exit code and resulting served state.

    Each archive is loaded once even if several runs fetch it, and only each market's latest load is written.
    A run without a readable archive leaves its market unchanged. The report is also persisted under `target`.
    """
    spark = runs.sparkSession
    served_tables = open_served_tables(spark, target)
    run_log = AppendTables(spark, f"{target}/run_log", {"runs": _RUN_REPORT_SCHEMA})
    with scratch(spark):
        run_archives = materialize(select_feeds(runs, archives, weekday_feeds))
        required_archives = lookup_join(
            archives,
            run_archives.select("archive_id").distinct(),
            ["archive_id"],
            "left_semi",
        )
        load = ArchiveLoad.of(required_archives, allowed_chains)
        report = materialize(
            _build_run_report(
                run_archives, materialize(load.summary()), served_tables.read("markets")
            )
        )
        latest_loads = materialize(
            report.filter("outcome = 'loaded'")
            .groupBy("market_id")
            .agg(
                F.max_by("archive_id", F.struct("run_at", "run_id")).alias("archive_id")
            )
        )
        if not latest_loads.isEmpty():
            serve(served_tables, load, latest_loads, "refresh")
        return run_log.read_version("runs", run_log.publish({"runs": report}))


def refresh_market(
    archives: DataFrame,
    market_id: int,
    run_at: datetime,
    target: str,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    weekday_feeds: Sequence[str] = WEEKDAY_FEEDS,
) -> int:
    """Refresh one market as of `run_at` (naive UTC). Return exit code 0 if an archive was loaded, otherwise 1."""
    run_id = int(run_at.strftime("%Y%m%d%H%M%S"))
    run = archives.sparkSession.createDataFrame(
        [(run_id, market_id, run_at)], TABLE_SCHEMAS["refresh_runs"]
    )
    market_archives = archives.filter(F.col("market_id") == market_id)
    result = run_refreshes(
        run, market_archives, target, allowed_chains, weekday_feeds
    ).first()
    log.log(
        logging.ERROR if result.exit_code else logging.INFO,
        "Refresh finished: %s",
        result.asDict(),
    )
    return result.exit_code


def _build_run_report(
    run_archives: DataFrame, summary: DataFrame, initial_markets: DataFrame
) -> DataFrame:
    archive_stats = F.struct("archive_id", "stores", "products")
    loads = summary.filter("readable").select(
        "archive_id", archive_stats.alias("loaded")
    )
    runs = lookup_join(run_archives, loads, ["archive_id"], "left")
    runs = lookup_join(
        runs,
        initial_markets.select("market_id", archive_stats.alias("initial")),
        ["market_id"],
        "left",
    )
    runs = forward_fill(
        runs, ["market_id"], ["run_at", "run_id"], F.col("loaded"), "latest"
    )

    has_failed = F.col("loaded").isNull()
    served_state = F.coalesce("latest", "initial")
    outcome = (
        F.when(F.col("archive_id").isNull(), "no_archive")
        .when(has_failed, "unreadable")
        .otherwise("loaded")
    )
    return runs.withColumns(
        {
            "outcome": outcome,
            "exit_code": has_failed.cast("int"),
            "served_archive_id": served_state["archive_id"],
            "served_stores": F.zeroifnull(served_state["stores"]),
            "served_products": F.zeroifnull(served_state["products"]),
        }
    )
