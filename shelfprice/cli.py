"""Load supermarket price feeds and query them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfprice.jobs.database import publish_to_database, read_from_database
from shelfprice.jobs.ingest import ingest, read_ingested
from shelfprice.jobs.refresh import read_market, refresh_from_zip, refresh_market
from shelfprice.jobs.staging import load_uploads
from shelfprice.jobs.uploads import serve_files
from shelfprice.operators import offers, search
from shelfprice.plans.registry import all_queries
from shelfprice.rules import (
    ALLOWED_CHAINS,
    DEFAULT_SEARCH_LIMIT,
    STATUS_FOUND,
    WEEKDAY_FEEDS,
)
from shelfprice.session import build_session
from shelfprice.sinks.database import URL_SETTING, Database
from shelfprice.sinks.versioned import NotPublishedError
from shelfprice.sources.csv_files import find_uploads
from shelfprice.sources.tables import read_serving_tables, read_table
from shelfprice.storage import list_names
from shelfprice.streaming.deliveries import SnapshotRefresh


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfprice").setLevel(logging.INFO)
    try:
        return args.command(args)
    except NotPublishedError as error:
        parser.error(str(error))


def _run_ingest_command(args: argparse.Namespace) -> int:
    """Load each daily archive into a store table and a price table. Fails if no archive is readable."""
    summary = ingest(
        build_session(), args.paths, args.target, args.chains, args.quarantine
    )
    summary.show(truncate=False)
    return int(summary.filter("readable").isEmpty())


def _load(args: argparse.Namespace) -> int:
    """Validate standalone product files, write a cleaned copy of each and append it to staging."""
    load_uploads(
        find_uploads(build_session(), args.paths), args.target, args.chains
    ).show(truncate=False)
    return 0


def _run_serve_command(args: argparse.Namespace) -> int:
    """Replace a market's serving tables with standalone store and product files, plus rows staged by load."""
    serve_files(
        build_session(), args.paths, args.target, args.chains, args.market, args.staging
    )
    return 0


def _run_refresh_command(args: argparse.Namespace) -> int:
    """Refresh a market from a downloaded ZIP or the weekday's archive. Fails without changes if it is unreadable."""
    spark = build_session()
    if "feed_archives.parquet" not in list_names(spark, args.source):
        return refresh_from_zip(
            spark, args.source, args.target, args.market, args.chains
        )
    archives = read_table(spark, args.source, "feed_archives")
    return refresh_market(
        archives, args.market, args.at, args.target, args.chains, args.feeds
    )


def _run_watch_command(args: argparse.Namespace) -> int:
    """Watch a landing directory and refresh each market from its latest archive."""
    SnapshotRefresh(build_session(), args.target, args.chains).watch(
        args.landing, args.every
    ).awaitTermination()
    return 0


def _run_publish_command(args: argparse.Namespace) -> int:
    """Replace the store and price tables of the configured database, and print control totals."""
    spark = build_session()
    publish_to_database(
        Database.configured(spark), *_read_served_tables(spark, args)
    ).show(truncate=False)
    return 0


def _run_lookup_command(args: argparse.Namespace) -> int:
    """Print a barcode's price comparison as JSON. Fails if no store offers it."""
    response = offers.answer_barcode(
        *_read_served_tables(build_session(), args), args.barcode
    ).first()
    print(response.body)
    return int(response.status != STATUS_FOUND)


def _run_search_command(args: argparse.Namespace) -> int:
    """Search products by description substring, listing the most widely available first."""
    products, _ = _read_served_tables(build_session(), args)
    return _output_result(search.search(products, args.term, args.limit), args)


def _run_query_command(args: argparse.Namespace) -> int:
    """Run a predefined query on a directory of Parquet tables."""
    query = all_queries()[args.name]
    if args.target and "target" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} publishes no tables, so it takes no --target.")
    options = {"target": args.target} if args.target else {}
    return _output_result(query(build_session(), args.data_dir, **options), args)


def _run_list_command(_: argparse.Namespace) -> int:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:<27} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _read_served_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if args.ingested:
        return read_ingested(spark, args.ingested, args.archive)
    if args.served:
        return read_market(spark, args.served, args.market)
    if args.database:
        return read_from_database(Database.configured(spark))
    return read_serving_tables(spark, args.tables)


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_load_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--target", required=True, help="folder of the published tables"
    )
    options.add_argument(
        "--chains",
        type=int,
        nargs="+",
        default=ALLOWED_CHAINS,
        help="the chains to load",
    )
    return options


def _build_read_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--ingested", metavar="FOLDER", help="the target of ingest")
    source.add_argument(
        "--served", metavar="FOLDER", help="the target of serve, refresh or watch"
    )
    source.add_argument(
        "--tables",
        metavar="FOLDER",
        help="folder with productos.parquet and comercios.parquet",
    )
    source.add_argument(
        "--database", action="store_true", help=f"the database that {URL_SETTING} names"
    )
    options.add_argument(
        "--archive",
        type=int,
        help="the archive id to read with --ingested, by default the newest",
    )
    options.add_argument(
        "--market", type=int, default=0, help="the market to read with --served"
    )
    return options


def _build_output_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--output", help="new folder for the whole result, as Parquet")
    options.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfprice", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    load_options = _build_load_options()
    read_options = _build_read_options()
    output_options = _build_output_options()

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    ingest_parser = add_command("ingest", _run_ingest_command, load_options)
    ingest_parser.add_argument("paths", nargs="+", help="ZIP files, or folders of them")
    ingest_parser.add_argument(
        "--no-quarantine",
        dest="quarantine",
        action="store_false",
        help="drop an unstorable record, not its file",
    )

    add_command("load", _load, load_options).add_argument(
        "paths", nargs="+", help="CSV files, or folders of them"
    )

    serve_parser = add_command("serve", _run_serve_command, load_options)
    serve_parser.add_argument("paths", nargs="+", help="CSV files, or folders of them")
    serve_parser.add_argument(
        "--staging",
        metavar="FOLDER",
        help="the target of load, whose rows are served too",
    )
    serve_parser.add_argument("--market", type=int, default=0)

    refresh_parser = add_command("refresh", _run_refresh_command, load_options)
    refresh_parser.add_argument(
        "source", help="a ZIP file, or a folder with feed_archives.parquet"
    )
    refresh_parser.add_argument("--market", type=int, default=0)
    refresh_parser.add_argument(
        "--at",
        type=_parse_utc_time,
        default="now",
        help="ISO time of the run, in UTC unless it has a zone",
    )
    refresh_parser.add_argument(
        "--feeds",
        nargs=7,
        default=WEEKDAY_FEEDS,
        metavar="FEED",
        help="per weekday, Monday first",
    )

    watch_parser = add_command("watch", _run_watch_command, load_options)
    watch_parser.add_argument("landing", help="folder in which archives land")
    watch_parser.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )

    add_command("publish", _run_publish_command, read_options)
    add_command("lookup", _run_lookup_command, read_options).add_argument("barcode")

    search_parser = add_command(
        "search", _run_search_command, read_options, output_options
    )
    search_parser.add_argument(
        "term", help="%% stands for any text and _ for one character"
    )
    search_parser.add_argument("--limit", type=int, default=DEFAULT_SEARCH_LIMIT)
    search_parser.add_argument(
        "--no-limit", dest="limit", action="store_const", const=None
    )

    query_parser = add_command("query", _run_query_command, output_options)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="a name that the list command shows",
    )
    query_parser.add_argument("data_dir", help="folder of Parquet tables")
    query_parser.add_argument(
        "--target",
        help="folder for the tables that the query publishes, where a stream resumes",
    )

    add_command("list", _run_list_command)
    return parser
