"""Display formatting for store names and prices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.parsing import empty_to_null
from shelfprice.rules import NAME_PREFIXES

NamePrefixes = Mapping[int, tuple[str, Sequence[str]]]


def resolve_store_name(banner_name: Column, legal_name: Column) -> Column:
    """Return the banner name, falling back to the legal name if null or empty. Whitespace-only names are kept."""
    return F.coalesce(empty_to_null(banner_name), legal_name)


def format_display_name(
    chain: Column, name: Column, prefixes: NamePrefixes = NAME_PREFIXES
) -> Column:
    """Prepend the chain's prefix to store names that would otherwise be ambiguous."""
    prefixed_names = [
        F.when(
            (chain == chain_id) & name.isin(*ambiguous_names),
            F.concat(F.lit(prefix), name),
        )
        for chain_id, (prefix, ambiguous_names) in prefixes.items()
    ]
    return F.coalesce(*prefixed_names, name)


def display_price(price: Column) -> Column:
    """Format a decimal price in whole pesos, rounding half to even, without separators: 1200.50 becomes $1200."""
    return F.concat(F.lit("$"), F.bround(price).cast("string"))


def to_json_with_nulls(struct_col: Column) -> Column:
    """Serialize a struct as JSON, including its null fields."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})
