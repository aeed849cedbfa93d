"""Field and header parsing for the feed's pipe-delimited records.

Spark's CSV source maps columns by position across files, reads empty strings as null and keeps the
quotes in `"DON" SATUR`. Column order varies by chain and quoting is inconsistent, so this module
splits the fields and resolves them against each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.schemas import CHAIN

# Matches the content between an opening and a closing quote. Embedded quotes are escaped by doubling.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(record: Column) -> Column:
    """Split a record or header into untrimmed values. Pipes inside a quoted field are not delimiters."""
    field_pattern = rf'\|((?:"{_QUOTED_CONTENT_PATTERN})?+[^|]*+)'
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("|"), record), F.lit(field_pattern), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, r"\|"))


def chain_column(column_names: Column) -> Column:
    """Return the first column name containing `CHAIN`, ignoring case, spaces and BOMs, or null if none does."""
    matching_names = F.filter(
        column_names,
        lambda name: F.translate(name, " \ufeff", "").rlike(f"(?i){CHAIN}"),
    )
    return F.get(matching_names, 0)


def column_index(column_names: Column, name: Column) -> Column:
    """Return the zero-based index of the last column called `name`, or null if there is none."""
    reverse_position = F.array_position(F.reverse(column_names), name)
    return F.when(reverse_position > 0, F.size(column_names) - reverse_position).cast(
        "int"
    )


def _unquote_field(field: Column) -> Column:
    """Unquote a field that starts with a quote, preserving any text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
