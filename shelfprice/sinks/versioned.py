"""Groups of versioned Parquet tables with atomic commits.

Each write goes to new directories, `<root>/<table>/version=<version>`, and becomes visible only when an
empty commit marker for that version is created in `<root>/_commits`. Readers use only committed versions,
so an interrupted job leaves the previous state readable. Published data is never overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.ranking import top_n_per_group
from shelfprice.sinks.layout import LOOKUP_WRITE_OPTIONS
from shelfprice.storage import OwnedFolder, create_empty_file, list_names

Tables = Mapping[str, DataFrame]
# Each value is a DataFrame, or a function that derives one from the version's other tables after they are written.
TableContents = Mapping[str, DataFrame | Callable[[Tables], DataFrame]]

_COMPACTED = "compacted"


class NotPublishedError(LookupError):
    """Raised when the requested data has not been published at the given location."""


class Commit(NamedTuple):
    """A published version and its commit label. Versions sort oldest first."""

    version: str
    label: str


class AppendTables:
    """Append-only tables. `schemas` maps each table name to its DDL schema."""

    partition_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)

    def publish(self, tables: TableContents, label: str = "load") -> str:
        """Write one DataFrame per table, commit them atomically, and return the version."""
        version = self.write(tables)
        self.commit(version, label)
        return version

    def publish_once(self, tables: Tables, label: str) -> str:
        """Publish `tables` idempotently and return the version. Skip the write if `label` is already committed."""
        return self.version_of(label) or self.publish(tables, label)

    def write(self, tables: TableContents) -> str:
        """Write an uncommitted version and return its ID. Partial output is deleted on failure."""
        commits = self.commits()
        if commits and not self.schemas.keys() & set(list_names(self.spark, self.root)):
            raise ValueError(f"{self.root} already holds the tables of another job.")
        sequence = int(commits[-1].version.partition("_")[0]) + 1 if commits else 1
        version = f"{sequence:010d}_{uuid.uuid4().hex[:12]}"
        folders = {
            name: OwnedFolder(self.spark, self._folder(name, version))
            for name in self.schemas
        }

        def write_table(name: str, df: DataFrame) -> None:
            df = df.select(*StructType.fromDDL(self.schemas[name]).names)
            df.write.options(**LOOKUP_WRITE_OPTIONS).partitionBy(
                *self.partition_by
            ).parquet(folders[name].path)

        base_tables = {
            name: tables[name]
            for name in self.schemas
            if isinstance(tables[name], DataFrame)
        }
        try:
            with ThreadPoolExecutor(len(base_tables)) as pool:
                list(
                    pool.map(
                        inheritable_thread_target(self.spark)(write_table),
                        base_tables,
                        base_tables.values(),
                    )
                )
            for name in self.schemas.keys() - base_tables.keys():
                write_table(
                    name,
                    tables[name](
                        {base: self.read_version(base, version) for base in base_tables}
                    ),
                )
        except Exception:
            for folder in folders.values():
                folder.remove()
            raise
        return version

    def commit(self, version: str, label: str) -> None:
        """Create the commit marker that makes a written version visible to readers."""
        create_empty_file(self.spark, f"{self.root}/_commits/{version}.{label}")

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        return sorted(
            Commit(*marker.split(".", 1))
            for marker in list_names(self.spark, f"{self.root}/_commits")
        )

    def version_of(self, label: str) -> str | None:
        """Return the latest version published under `label`, if any, so that a retried step can be skipped."""
        return max(
            (commit.version for commit in self.commits() if commit.label == label),
            default=None,
        )

    def read_version(self, name: str, version: str) -> DataFrame:
        """Return the rows written to a table by a single version."""
        return self._scan(name, [version]).drop("version")

    def snapshot(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of all tables. They are empty before the first commit."""
        commits = self._live_commits()
        versions = sorted({commit.version for commit in commits})
        scans = {name: self._scan(name, versions) for name in self.schemas}
        return {
            name: df.drop("version")
            for name, df in self._current(scans, commits).items()
        }

    def read(self, name: str) -> DataFrame:
        """Return the current rows of one table."""
        return self.snapshot()[name]

    def compact(
        self, beyond: int = 1, merge: Callable[[Tables], Tables] = dict
    ) -> None:
        """Compact the current rows into one version if there are more than `beyond` live versions.

        Not safe with concurrent writers. Cleanup of older versions is left to the storage retention policy.
        """
        if len(self._live_commits()) > beyond:
            self.publish(merge(self.snapshot()), _COMPACTED)

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        compaction_indexes = [
            index for index, commit in enumerate(commits) if commit.label == _COMPACTED
        ]
        return commits[max(compaction_indexes, default=0) :]

    def _current(self, scans: Tables, commits: Sequence[Commit]) -> Tables:
        """Return the rows of the live versions that have not been superseded by a later commit."""
        return scans

    def _scan(self, name: str, versions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schemas[name]}, version string")
        if not versions:
            return reader.parquet().limit(0)
        folders = [self._folder(name, version) for version in versions]
        return reader.option("basePath", f"{self.root}/{name}").parquet(*folders)

    def _folder(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"


class KeyedTables(AppendTables):
    """Merge-on-read tables in which a commit writes only the keys it changes and replaces all their rows.

    The first table is the primary table, with one row for each key that the commit replaces. With no other
    tables, this is an upsert. Child tables may have zero or more rows per key. The latest commit wins,
    unless an earlier one has greater values in the primary table's `precedence` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        key: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        super().__init__(spark, root, schemas)
        self.key = list(key)
        self.precedence = list(precedence)

    def _current(self, scans: Tables, commits: Sequence[Commit]) -> Tables:
        if len(commits) <= 1:
            return scans
        primary, *children = self.schemas
        newest_first = [
            F.desc_nulls_last(name) for name in (*self.precedence, "version")
        ]
        latest_df = top_n_per_group(
            scans[primary], self.key, newest_first, 1, "_newest"
        ).drop("_newest")
        if not children:
            return {primary: latest_df}
        # Collects at most one value per commit, and lets the child scans skip fully superseded versions.
        active_versions = [
            row.version for row in latest_df.select("version").distinct().collect()
        ]
        keys_df = latest_df.select(*self.key, "version")
        child_dfs = {
            name: lookup_join(
                self._scan(name, active_versions), keys_df, keys_df.columns, "left_semi"
            )
            for name in children
        }
        return {primary: latest_df} | {
            name: child_dfs[name].select(*scans[name].columns) for name in children
        }


class DailyTables(AppendTables):
    """Tables partitioned by `feed_date`. A commit replaces a whole partition, even if the new data is empty."""

    partition_by = ("feed_date",)

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        super().__init__(
            spark,
            root,
            {name: f"{columns}, feed_date date" for name, columns in schemas.items()},
        )

    def replace_days(self, tables: Tables, days: Iterable[date]) -> None:
        """Write all `days` in one pass, then commit each day in date order."""
        version = self.write(tables)
        for day in sorted(days):
            self.commit(version, day.isoformat())

    def days(self) -> list[date]:
        """List the published days in order."""
        return [date.fromisoformat(commit.label) for commit in self._live_commits()]

    def day(self, day: date | None = None) -> dict[str, DataFrame]:
        """Return the tables for `day`, which defaults to the latest. Only that day's partition is read."""
        day = day or max(self.days(), default=None)
        return {
            name: df.filter(F.col("feed_date") == F.lit(day))
            for name, df in self.snapshot().items()
        }

    def compact(
        self, beyond: int = 1, merge: Callable[[Tables], Tables] = dict
    ) -> None:
        """Do nothing, since each day is already stored in a single version."""

    def _live_commits(self) -> list[Commit]:
        latest_by_day = {commit.label: commit for commit in self.commits()}
        return [latest_by_day[day] for day in sorted(latest_by_day)]

    def _current(self, scans: Tables, commits: Sequence[Commit]) -> Tables:
        is_live = F.concat_ws(".", "version", "feed_date").isin(
            [".".join(commit) for commit in commits]
        )
        return {
            name: df.filter(is_live).select("feed_date", *df.drop("feed_date").columns)
            for name, df in scans.items()
        }
