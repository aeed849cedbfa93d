"""Validate raw product records, assign reject reasons and determine which files can be loaded.

A *rejected* record fails a validation rule and is dropped individually. An *unstorable* record is valid
but contains a value that the typed tables cannot store. It *quarantines* its whole file, because file
loads are all-or-nothing.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.parsing import (
    contains_nul,
    is_amount,
    is_integer,
    parse_id,
    parse_price,
    trimmed,
)
from shelfprice.rules import ALLOWED_CHAINS, REJECT_REASONS
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import with_columns_no_pushdown
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import (
    BANNER,
    BARCODE,
    BRAND,
    CHAIN,
    DESCRIPTION,
    PRICE,
    PRODUCT_FIELDS,
)

SOURCE_FILE_KEY = ("source_file",)
RECORD_COUNT_COLUMNS = (
    "records",
    "valid",
    "unstorable",
    *REJECT_REASONS,
    "loaded",
    "rejected",
)

_PARSERS = {CHAIN: parse_id, BANNER: parse_id, PRICE: parse_price}


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Trim and cast the six product fields. Unparseable values become null, and no records are dropped."""
    return raw_df.withColumns(_trimmed_fields()).withColumns(_typed_fields())


def validate_records(
    raw_df: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Parse records as `parse_fields` does, adding `reject_reason` (null if valid) and an `unstorable` flag."""
    parsed_df = raw_df.withColumns(_trimmed_fields()).withColumns(
        _typed_fields(prefix="typed_")
    )
    validated_df = with_columns_no_pushdown(
        parsed_df, _validated_fields(tuple(allowed_chains))
    )
    return validated_df.select(
        *raw_df.columns, "reject_reason", _is_unstorable().alias("unstorable")
    )


def is_storable() -> Column:
    """Return a predicate for rows of `validate_records` that are both valid and storable."""
    return F.col("reject_reason").isNull() & ~F.col("unstorable")


def with_reject_reason(
    raw_df: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Add `reject_reason` to the records, leaving their raw field values unchanged."""
    validated_df = validate_records(
        raw_df.withColumn("_sent", F.struct(*raw_df.columns)), allowed_chains
    )
    return validated_df.select("_sent.*", "reject_reason")


def get_storable_records(
    raw_df: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Return the typed records that are valid and storable, including those in quarantined files."""
    return (
        validate_records(raw_df, allowed_chains)
        .filter(is_storable())
        .select(*raw_df.columns)
    )


def quarantined_files(
    raw_df: DataFrame,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    file_key: Sequence[str] = SOURCE_FILE_KEY,
) -> DataFrame:
    """Return the materialized keys of files with an unstorable record. A prefilter avoids parsing most records."""
    candidates_df = raw_df.filter(_may_be_unstorable())
    return materialize(
        validate_records(candidates_df, allowed_chains)
        .filter("unstorable")
        .select(*file_key)
        .distinct()
    )


def find_quarantined_files_and_dates(
    raw_df: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> tuple[DataFrame, list[date]]:
    """Return the quarantined files and all distinct `feed_date` values, computed in a single scan."""
    candidate_record = F.when(
        _may_be_unstorable(), F.array(F.struct(*SOURCE_FILE_KEY, *PRODUCT_FIELDS))
    )
    validated_df = validate_records(
        raw_df.select("feed_date", F.inline_outer(candidate_record)), allowed_chains
    )
    quarantined_file = F.when(F.col("unstorable"), F.col("source_file")).alias(
        "source_file"
    )
    dates_and_files_df = materialize(
        validated_df.select("feed_date", quarantined_file).distinct()
    )
    feed_dates = [
        row.feed_date
        for row in dates_and_files_df.select("feed_date").distinct().collect()
    ]
    return dates_and_files_df.select(*SOURCE_FILE_KEY).dropna(), feed_dates


def staged_records(
    raw_df: DataFrame,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    quarantined_df: DataFrame | None = None,
) -> DataFrame:
    """Return the typed, valid records of all non-quarantined files, including duplicates.

    Pass `quarantined_df`, the keys of the files to exclude, if they have already been computed.
    """
    quarantined_df = (
        quarantined_files(raw_df, allowed_chains)
        if quarantined_df is None
        else quarantined_df
    )
    return lookup_join(
        get_storable_records(raw_df, allowed_chains),
        quarantined_df,
        quarantined_df.columns,
        "left_anti",
    )


def build_file_report(
    raw_df: DataFrame,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    file_key: Sequence[str] = SOURCE_FILE_KEY,
) -> DataFrame:
    """Validate raw records and count the outcomes per file. See `summarize_files` for the output columns."""
    return summarize_files(
        validate_records(raw_df, allowed_chains).withColumn("weight", F.lit(1)),
        file_key,
    )


def summarize_files(
    validated_df: DataFrame, file_key: Sequence[str], quarantine: bool = True
) -> DataFrame:
    """Aggregate validation counts per file. Each input row represents `weight` records, the first at `row_no`.

    The result has the `RECORD_COUNT_COLUMNS`, `first_unstorable_row` and `quarantined`. A quarantined file
    has 0 `loaded` and 0 `rejected`. If `quarantine` is false, unstorable records count as rejected instead.
    """

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    reason = F.col("reject_reason")
    counts_df = validated_df.groupBy(*file_key).agg(
        F.sum("weight").alias("records"),
        weighted_count_if(reason.isNull()).alias("valid"),
        weighted_count_if(F.col("unstorable")).alias("unstorable"),
        *(weighted_count_if(reason == name).alias(name) for name in REJECT_REASONS),
        F.min(F.when(F.col("unstorable"), F.col("row_no"))).alias(
            "first_unstorable_row"
        ),
    )
    is_quarantined = F.lit(quarantine) & (F.col("unstorable") > 0)
    storable_count = F.col("valid") - F.col("unstorable")
    return counts_df.withColumns(
        {
            "quarantined": is_quarantined,
            "loaded": F.when(is_quarantined, 0).otherwise(storable_count),
            "rejected": F.when(is_quarantined, 0).otherwise(
                F.col("records") - storable_count
            ),
        }
    )


def unpivot_reject_counts(
    report_df: DataFrame, file_key: Sequence[str] = SOURCE_FILE_KEY
) -> DataFrame:
    """Unpivot a `build_file_report` result to one row per file and reject reason, including zero counts."""
    unpivoted_df = report_df.unpivot(
        [*file_key, "records", "valid"], list(REJECT_REASONS), "reason", "rejected"
    )
    return unpivoted_df.select(*file_key, "reason", "rejected", "records", "valid")


# The expressions below are cached because building them takes hundreds of JVM calls.
@cache
def _trimmed_fields() -> dict[str, Column]:
    return {field: trimmed(F.col(field)) for field in PRODUCT_FIELDS}


@cache
def _typed_fields(prefix: str = "") -> dict[str, Column]:
    return {prefix + field: parse(F.col(field)) for field, parse in _PARSERS.items()}


@cache
def _validated_fields(allowed_chains: tuple[int, ...]) -> dict[str, Column]:
    """Return expressions for the output fields and for `reject_reason`, the first rule that fails.

    Numeric overflow is not a reject reason, so the original string is checked when a typed value is null.
    """
    columns = {
        field: F.col(f"typed_{field}" if field in _PARSERS else field)
        for field in PRODUCT_FIELDS
    }
    reason = (
        F.when(columns[BARCODE].isNull(), "sin_id_producto")
        .when(columns[CHAIN].isNull() & ~is_integer(F.col(CHAIN)), "otros")
        .when(
            columns[CHAIN].isNull() | ~columns[CHAIN].isin(*allowed_chains),
            "id_comercio_no_permitido",
        )
        .when(columns[BANNER].isNull() & ~is_integer(F.col(BANNER)), "sin_id_bandera")
        .when(columns[PRICE].isNull() & ~is_amount(F.col(PRICE)), "sin_precio")
        .when(columns[DESCRIPTION].isNull(), "sin_descripcion")
    )
    return columns | {"reject_reason": reason}


@cache
def _is_unstorable() -> Column:
    """Flag valid, typed records with an overflow or a NUL. Their banner or price is null only if it overflowed."""
    has_overflow = F.isnull(BANNER) | F.isnull(PRICE)
    return F.isnull("reject_reason") & (
        has_overflow | contains_nul(BARCODE, DESCRIPTION, BRAND)
    )


@cache
def _may_be_unstorable() -> Column:
    """Flag raw records that may be unstorable. Only a long number, an exponent or an infinity can overflow."""
    is_long = (F.octet_length(BANNER) > 9) | (F.octet_length(PRICE) > 8)
    has_exponent_or_inf = reduce(
        or_, (F.col(PRICE).contains(letter) for letter in "eEfF")
    )
    return is_long | has_exponent_or_inf | contains_nul(BARCODE, DESCRIPTION, BRAND)
