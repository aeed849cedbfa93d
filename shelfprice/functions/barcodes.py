"""Validation and normalization of GTIN barcodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GTIN_LENGTHS = (8, 12, 13, 14)
_MAX_GTIN_LENGTH = max(GTIN_LENGTHS)


def strip_leading_zeros(barcode: Column) -> Column:
    """Strip a barcode's leading zeros, which are lost whenever it is cast to a number."""
    return F.ltrim(barcode, F.lit("0"))


def padded(barcode: Column) -> Column:
    """Left-pad a barcode with zeros to 14 digits. Return null if it is non-numeric or too long."""
    return F.when(
        _is_digits(barcode) & (F.length(barcode) <= _MAX_GTIN_LENGTH),
        F.lpad(barcode, _MAX_GTIN_LENGTH, "0"),
    )


def barcode_status(barcode: Column) -> Column:
    """Return not_digits, bad_length, bad_check_digit or valid, whichever applies first."""
    digits = F.lpad(barcode, _MAX_GTIN_LENGTH, "0")
    positions = range(1, _MAX_GTIN_LENGTH + 1)
    checksum = sum(
        F.substring(digits, pos, 1).cast("int") * (3 if pos % 2 else 1)
        for pos in positions
    )
    return (
        F.when(~_is_digits(barcode), "not_digits")
        .when(~F.length(barcode).isin(*GTIN_LENGTHS), "bad_length")
        .when(checksum % 10 != 0, "bad_check_digit")
        .otherwise("valid")
    )


def _is_digits(barcode: Column) -> Column:
    return barcode.rlike(r"\A[0-9]+\z")
