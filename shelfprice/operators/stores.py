"""Store table operators: record validation, deduplication and upsert classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.parsing import contains_nul, parse_id, trimmed
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.scaling.partitioning import with_columns_no_pushdown
from shelfprice.schemas import BANNER, CHAIN, STORE_KEY, STORE_TEXT_FIELDS

DELIVERY_ORDER = ("feed_date", "landed_at", "source_file", "row_no")


def filter_valid_stores(
    raw_df: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Keep records from allowed chains with integer IDs and no NUL characters. Text fields are not trimmed."""
    typed_df = with_columns_no_pushdown(
        raw_df, {field: parse_id(trimmed(F.col(field))) for field in STORE_KEY}
    )
    is_valid = (
        F.col(CHAIN).isin(*allowed_chains)
        & F.col(BANNER).isNotNull()
        & ~contains_nul(*STORE_TEXT_FIELDS)
    )
    return typed_df.filter(is_valid).select(*raw_df.columns)


def latest_record(order_cols: Sequence[str]) -> Column:
    """Aggregate to a struct of the latest record's `order_cols` and text fields, even if those are empty or null."""
    return F.max(F.struct(*order_cols, *STORE_TEXT_FIELDS))


def deduplicate_stores(
    valid_df: DataFrame, order_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record, ordered by `order_cols`, for each store in each `within` group."""
    latest_df = valid_df.groupBy(*within, *STORE_KEY).agg(
        latest_record(order_cols).alias("last")
    )
    return latest_df.select(
        *within, *STORE_KEY, *(f"last.{field}" for field in STORE_TEXT_FIELDS)
    )


def daily_stores(
    raw_df: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Return a store snapshot for each `feed_date`, built only from that day's records."""
    return deduplicate_stores(
        filter_valid_stores(raw_df, allowed_chains),
        DELIVERY_ORDER,
        within=["feed_date"],
    )


def classify_upsert_actions(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Label each store in `current_df` with its `action` relative to `previous_df`: inserted, updated or unchanged."""
    text_fields = F.struct(*STORE_TEXT_FIELDS)
    joined_df = current_df.join(
        previous_df.select(*STORE_KEY, text_fields.alias("earlier")), STORE_KEY, "left"
    )
    action = F.when(F.col("earlier").isNull(), "inserted").when(
        text_fields == F.col("earlier"), "unchanged"
    )
    return joined_df.select(
        *STORE_KEY, *STORE_TEXT_FIELDS, action.otherwise("updated").alias("action")
    )
