"""Streaming jobs that ingest landed archives and uploaded files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfprice.jobs.archive_load import ArchiveLoad
from shelfprice.jobs.refresh import serve, open_served_tables, snapshot_date
from shelfprice.jobs.staging import open_upload_staging, validate_uploads
from shelfprice.operators.stores import filter_valid_stores, latest_record
from shelfprice.rules import ALLOWED_CHAINS, STORES_FILE
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import STORE_KEY, STORE_SCHEMA
from shelfprice.sinks.versioned import AppendTables, KeyedTables
from shelfprice.sources.archives import (
    find_empty_archives,
    inspect_archives,
    stream_archives,
)
from shelfprice.sources.csv_files import (
    read_csv_blocks,
    store_records,
    filter_uploads_by_name,
)
from shelfprice.streaming.job import MAX_VERSIONS, StreamJob, UpsertJob


class SnapshotRefresh(StreamJob):
    """Publishes the latest readable archive per market, ordered by snapshot date, landing time and ID.

    Archives are ranked on their metadata, and only the latest per market is extracted. Unreadable archives
    leave the serving tables unchanged and are recorded in `failures`.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    ):
        super().__init__(open_served_tables(spark, target))
        self.allowed_chains = allowed_chains
        unreadable_schema = (
            "archive_id bigint, market_id bigint, landed_at timestamp_ntz"
        )
        self.failures = AppendTables(
            spark, f"{target}/failures", {"unreadable": unreadable_schema}
        )
        self._landing: str | None = None

    def watch(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over ZIP files arriving under `landing_dir`."""
        self._landing = landing_dir
        return self.start(stream_archives(self.spark, landing_dir), interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        inspected_df = materialize(inspect_archives(batch_df, self.allowed_chains))
        unreadable_df = inspected_df.filter("NOT readable")
        if self._landing:
            reported_df = self.failures.read("unreadable")
            empty_archives_df = find_empty_archives(self.spark, self._landing).join(
                reported_df, "archive_id", "left_anti"
            )
            unreadable_df = unreadable_df.unionByName(
                empty_archives_df, allowMissingColumns=True
            )
        self.failures.publish_once({"unreadable": unreadable_df}, label)

        order_by = ["snapshot_date", "landed_at", "archive_id"]
        incoming_df = inspected_df.filter("readable").withColumn(
            "snapshot_date", snapshot_date()
        )
        candidates_df = incoming_df.select("market_id", *order_by).union(
            self.tables.read("markets").select("market_id", *order_by)
        )
        latest_ids_df = candidates_df.groupBy("market_id").agg(
            F.max(F.struct(*order_by))["archive_id"].alias("archive_id")
        )
        latest_df = materialize(
            inspected_df.join(latest_ids_df, ["market_id", "archive_id"], "left_semi")
        )
        serve(
            self.tables,
            ArchiveLoad(batch_df, latest_df, self.allowed_chains),
            latest_df,
            label,
        )
        self.tables.compact(beyond=MAX_VERSIONS)
        self.failures.compact(beyond=MAX_VERSIONS)

    def result(self) -> DataFrame:
        return self.tables.read("products")


class UploadStaging(StreamJob):
    """Validates and stages each uploaded product file once. The `files` table reports failures and rejects."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    ):
        super().__init__(open_upload_staging(spark, target))
        self.allowed_chains = allowed_chains

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.tables.publish(validate_uploads(batch_df, self.allowed_chains), label)

    def result(self) -> DataFrame:
        return self.tables.read("staging")


class StoreUploads(UpsertJob):
    """Upserts uploaded store files, keeping the latest record by landing time regardless of processing order."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    ):
        schemas = {"stores": f"{STORE_SCHEMA}, file_id bigint, accepted bigint"}
        super().__init__(KeyedTables(spark, target, schemas, STORE_KEY))
        self.allowed_chains = allowed_chains

    def transform(self, stream_df: DataFrame) -> DataFrame:
        file_key = ["landed_at", "file_id"]
        blocks_df = repartition_by_keys(
            read_csv_blocks(filter_uploads_by_name(stream_df, STORES_FILE)),
            "file_id",
            "first_row_no",
        )
        return (
            filter_valid_stores(store_records(blocks_df, file_key), self.allowed_chains)
            .groupBy(*STORE_KEY)
            .agg(
                latest_record([*file_key, "row_no"]).alias("last"),
                F.count("*").alias("accepted"),
            )
            .select(*STORE_KEY, "last.*", "accepted")
        )
