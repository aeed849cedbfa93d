"""Shared job steps that derive stores, prices and summary counts from inspected daily archives."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.catalog import preaggregate_files
from shelfprice.operators.stores import filter_valid_stores, deduplicate_stores
from shelfprice.operators.validation import (
    RECORD_COUNT_COLUMNS,
    is_storable,
    summarize_files,
)
from shelfprice.rules import ALLOWED_CHAINS, PRODUCTS_FILE, STORES_FILE
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import PRODUCT_FIELDS, PRODUCT_KEY
from shelfprice.sources.archives import (
    INNER_ZIP,
    filter_blocks_by_name,
    inspect_archives,
    unpack,
    summarize_zip_status,
)
from shelfprice.sources.csv_files import (
    get_file_headers,
    parse_product_records,
    store_records,
)

SUMMARY_COUNTS = (
    "zips_selected",
    "zips_skipped",
    "zips_processed",
    "rows_staged",
    "rows_rejected",
    "stores",
    "products",
)


class ArchiveLoad:
    """Lazily derives tables from the files in `archives` that are listed in the materialized `opened` table.

    Each inner ZIP is unpacked once and each product record is parsed once, however many outputs are used.
    If `quarantine` is false, only the unstorable records are dropped rather than their entire files.
    """

    def __init__(
        self,
        archives: DataFrame,
        opened: DataFrame,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
        quarantine: bool = True,
    ):
        self.archives = archives
        self.opened = opened
        self.allowed_chains = allowed_chains
        self.quarantine = quarantine

    @classmethod
    def of(
        cls,
        archives: DataFrame,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
        quarantine: bool = True,
    ) -> "ArchiveLoad":
        """Create a load by inspecting a DataFrame of archive files."""
        return cls(
            archives,
            materialize(inspect_archives(archives, allowed_chains)),
            allowed_chains,
            quarantine,
        )

    @cached_property
    def stores(self) -> DataFrame:
        """Each archive's store table."""
        return archive_stores(
            self._blocks.withColumn("records", F.col("store_records")),
            self.allowed_chains,
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The lowest-priced record per loadable file, store and barcode, before deduplication across files."""
        storable_df = self._condensed.filter(is_storable())
        if self.quarantine:
            quarantined_files = materialize(
                self._condensed.filter("unstorable").select(*INNER_ZIP)
            )
            storable_df = lookup_join(
                storable_df, quarantined_files, INNER_ZIP, "left_anti"
            )
        return storable_df.select("archive_id", *PRODUCT_FIELDS)

    def inner_zips(self) -> DataFrame:
        """Return the status of both CSV files and the product record counts for each selected inner ZIP."""
        report = summarize_zip_status(self._blocks).join(
            self._product_files.drop("first_unstorable_row"), INNER_ZIP, "left"
        )
        return report.fillna(0, RECORD_COUNT_COLUMNS).fillna({"quarantined": False})

    def summary(
        self, written_tables: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return the inspected archives with the `SUMMARY_COUNTS` columns in place of `members`.

        If `written_tables` is given, its `stores` and `products` are counted to avoid recomputing them.
        """
        output_tables = written_tables or {
            "stores": self.stores,
            "products": self.candidates.select("archive_id", *PRODUCT_KEY).distinct(),
        }

        def select_metrics(df: DataFrame, **metrics: Column | int) -> DataFrame:
            return df.select(
                "archive_id",
                *(F.lit(value).alias(name) for name, value in metrics.items())
            )

        product_headers = get_file_headers(
            filter_blocks_by_name(self._blocks, PRODUCTS_FILE)
        ).filter(F.col("csv_path").isNotNull())
        metric_dfs = [
            select_metrics(
                self.opened,
                zips_selected=_count_members_with_role("selected"),
                zips_skipped=_count_members_with_role("skipped"),
            ),
            select_metrics(product_headers, zips_processed=1),
            select_metrics(
                self._product_files,
                rows_staged=F.col("loaded"),
                rows_rejected=F.col("rejected"),
            ),
            select_metrics(output_tables["stores"], stores=1),
            select_metrics(output_tables["products"], products=1),
        ]
        counts = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
            .groupBy("archive_id")
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in SUMMARY_COUNTS))
        )
        return self.opened.drop("members").join(counts, "archive_id")

    @cached_property
    def _blocks(self) -> DataFrame:
        """Both CSV files of every selected inner ZIP. Store records get a separate column to allow column pruning."""
        is_store_file = F.col("csv_name") == STORES_FILE
        records = F.col("records")
        record_columns = {
            "records": F.when(~is_store_file, records),
            "store_records": F.when(is_store_file, records),
        }
        return materialize(
            unpack(self.archives, self.opened).withColumns(record_columns),
            large_rows=True,
        )

    @cached_property
    def _condensed(self) -> DataFrame:
        records = parse_product_records(
            filter_blocks_by_name(self._blocks, PRODUCTS_FILE), INNER_ZIP
        )
        return materialize(preaggregate_files(records, self.allowed_chains, INNER_ZIP))

    @cached_property
    def _product_files(self) -> DataFrame:
        return summarize_files(self._condensed, INNER_ZIP, self.quarantine)


def archive_stores(
    blocks: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Return each archive's deduplicated stores, keeping the last record by inner ZIP path and then row number."""
    records = store_records(filter_blocks_by_name(blocks, STORES_FILE), INNER_ZIP)
    return deduplicate_stores(
        filter_valid_stores(records, allowed_chains),
        ["member", "row_no"],
        within=["archive_id"],
    )


def _count_members_with_role(role: str) -> Column:
    roles = F.col("members.role")
    return F.array_size(roles) - F.array_size(F.array_remove(roles, role))
