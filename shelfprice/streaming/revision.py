"""Incremental streaming reports that accept arbitrarily late data, at a cost independent of the stream's age."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize
from shelfprice.sinks.versioned import AppendTables, KeyedTables
from shelfprice.storage import create_empty_file, list_names
from shelfprice.streaming import job


class History(AppendTables):
    """An append-only `facts` table partitioned by `day`. Reading one day does not scan other partitions."""

    partition_by = ("day",)

    def __init__(self, spark: SparkSession, root: str, facts: str):
        super().__init__(spark, root, {"facts": f"{facts}, day date"})

    def commit(self, version: str, label: str) -> None:
        for day in self.days(version):
            create_empty_file(self.spark, f"{self.root}/_days/day={day}/{version}")
        super().commit(version, label)

    def days(self, version: str | None = None) -> list[date]:
        """List the day partitions in `version`, or across all versions if omitted."""
        names = list_names(
            self.spark,
            self._folder("facts", version) if version else f"{self.root}/_days",
        )
        return sorted(
            date.fromisoformat(name.removeprefix("day="))
            for name in names
            if name.startswith("day=")
        )

    def read_days(self, days: Sequence[date], before_version: str) -> DataFrame:
        """Return the facts for `days` that were committed before `before_version`."""
        matching_versions = {
            version
            for day in days
            for version in list_names(self.spark, f"{self.root}/_days/day={day}")
        }
        versions = [
            version
            for version, _ in self.commits()
            if version in matching_versions and version < before_version
        ]
        return (
            self._scan("facts", versions)
            .filter(F.col("day").isin(*days))
            .drop("day", "version")
        )


class IncrementalReportJob(job.StreamJob):
    """Incrementally maintains a report under arbitrarily late data, which a watermark would drop.

    Each batch is reduced to *facts*, which are appended to a `History`. The report is then computed with
    and without the batch, for the affected groups and days only. Rows that differ are upserted or deleted.
    `group_cols` identifies groups of facts that depend on each other. `facts` and `report` are DDL schemas,
    and `key` is the part of the report schema that uniquely identifies a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        group_cols: Sequence[str],
        facts: str,
        key: str,
        report: str,
    ):
        super().__init__(
            KeyedTables(
                spark,
                target,
                {"keys": key, "report": report},
                StructType.fromDDL(key).names,
            )
        )
        self.group = list(group_cols)
        self.history = History(spark, f"{target}/history", facts)

    @abstractmethod
    def day(self) -> Column:
        """Return the expression for a fact's day partition."""

    @abstractmethod
    def condense(self, facts: DataFrame) -> DataFrame:
        """Deduplicate or pre-aggregate facts. Must be idempotent and safe to apply to any subset first."""

    @abstractmethod
    def report(self, facts: DataFrame) -> DataFrame:
        """Compute the report from the reduced facts for a subset of groups and days."""

    def affected_days(self, batch_days: Sequence[date]) -> Sequence[date]:
        """Return the days that must always be read. Defaults to all days from the batch's earliest day onward."""
        return [day for day in self.history.days() if day >= batch_days[0]]

    def reaching_back(
        self, prior_facts: DataFrame, new_facts: DataFrame, since: date
    ) -> DataFrame:
        """Return the groups that need history before `since`, in addition to `prior_facts`, to process `new_facts`."""
        return new_facts.select(*self.group).limit(0)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        version = self.history.publish_once(
            {"facts": self.condense(batch_df).withColumn("day", self.day())}, label
        )
        self.revise(
            self.history.read_version("facts", version).drop("day"), version, label
        )

    def revise(self, new_facts: DataFrame, version: str, label: str) -> None:
        """Publish the report changes caused by `new_facts`, which are stored as `version` of the history."""
        batch_days = self.history.days(version)
        num_commits = len(self.tables.commits())
        if batch_days and num_commits:
            prior_facts = self._context(new_facts, batch_days, version)
            old_report = materialize(self.report(self.condense(prior_facts)))
            new_report = materialize(
                self.report(self.condense(prior_facts.unionByName(new_facts)))
            )
            upserts = materialize(new_report.subtract(old_report))
            changed_keys = (
                upserts.unionByName(old_report.subtract(new_report))
                .select(*self.tables.key)
                .distinct()
            )
        else:
            upserts = self.report(new_facts)
            changed_keys = lambda written: written["report"]
        self.tables.publish({"keys": changed_keys, "report": upserts}, label)
        # Compact progressively less often, so that total compaction cost stays proportional to the report size.
        self.tables.compact(beyond=max(job.MAX_VERSIONS, num_commits // 2))

    def result(self) -> DataFrame:
        return self.tables.read("report")

    def _context(
        self, new_facts: DataFrame, batch_days: Sequence[date], version: str
    ) -> DataFrame:
        """Read prior facts for the batch's groups, doubling the lookback step for groups that need more history."""

        def read_group_facts(groups: DataFrame, days: Sequence[date]) -> DataFrame:
            return materialize(
                lookup_join(
                    self.history.read_days(days, version),
                    groups,
                    self.group,
                    "left_semi",
                )
            )

        prior_facts = read_group_facts(
            new_facts.select(*self.group).distinct(), self.affected_days(batch_days)
        )
        unread_days, days = [
            day for day in self.history.days() if day < batch_days[0]
        ], batch_days[:1]
        while (
            unread_days
            and not (
                groups := materialize(
                    self.reaching_back(prior_facts, new_facts, days[0])
                )
            ).isEmpty()
        ):
            step = 2 * len(days)
            unread_days, days = unread_days[:-step], unread_days[-step:]
            prior_facts = prior_facts.unionByName(read_group_facts(groups, days))
        return prior_facts
