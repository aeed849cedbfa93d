"""Parse raw feed fields into typed values, returning null for invalid input."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.schemas import PRICE_TYPE

# Unicode whitespace plus the four ASCII separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INFINITY_PATTERN = r"[+-]?(?i:inf|infinity)"
# At most 15 digits, which fit in a double without loss of precision.
_SHORT_DECIMAL_PATTERN = r"[0-9]{1,8}(?:\.[0-9]{1,7})?"
# Local price formats: a decimal comma with optional dots as thousands separators, or a decimal point.
_COMMA_CENTS_PATTERN = r"[+-]?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]{1,2})?"
_POINT_CENTS_PATTERN = r"[+-]?[0-9]+\.[0-9]{1,2}"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace from `text`, returning null if the result is empty."""
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII characters.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(
        empty_to_null(F.btrim(text, F.lit(WHITE_SPACE)))
    )


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_integer(text: Column) -> Column:
    """Check whether `text` is an integer of any size, such as +9 or 09 but not 9.0. False for null."""
    return _is_full_match(text, INTEGER_PATTERN)


def is_amount(text: Column) -> Column:
    """Check whether `text` is a number of any size, including infinity. False for null."""
    return _is_full_match(text, f"{NUMBER_PATTERN}|{INFINITY_PATTERN}")


def parse_id(text: Column) -> Column:
    """Parse a chain or banner id, returning null unless it is a valid 32-bit integer."""
    return F.when(is_integer(text), text.try_cast("int")).cast("bigint")


def parse_price(text: Column) -> Column:
    """Parse a price to the nearest cent, rounding half away from zero. Return null if non-numeric or on overflow.

    The text is interpreted as the nearest double. Short decimals are unaffected by this and are cast directly.
    """
    # Validate the format first because Spark's cast also accepts Java literals such as 1.5f and 0x1p3.
    via_double = F.when(
        _is_full_match(text, NUMBER_PATTERN),
        text.try_cast("double").try_cast(PRICE_TYPE),
    )
    return F.when(
        _is_full_match(text, _SHORT_DECIMAL_PATTERN), text.try_cast(PRICE_TYPE)
    ).otherwise(via_double)


def parse_local_price(text: Column) -> Column:
    """Parse a locale-formatted price such as `$99.90`, `-12,50` or `$ 1.234,50`, returning null if invalid."""
    amount = F.regexp_replace(text, r"\A([+-]?)\$ ?", "$1")
    normalized = F.when(_is_full_match(amount, _POINT_CENTS_PATTERN), amount).when(
        _is_full_match(amount, _COMMA_CENTS_PATTERN), F.translate(amount, ",.", ".")
    )
    return normalized.try_cast(PRICE_TYPE)


def contains_nul(*column_names: str) -> Column:
    """Check whether any of the given columns contains NUL (U+0000), which database text columns reject."""
    return reduce(
        or_,
        (F.col(name).isNotNull() & F.col(name).contains("\0") for name in column_names),
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")
