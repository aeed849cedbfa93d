"""Tokenization and pack size parsing for product descriptions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each unit alias to its base unit and the divisor that converts a quantity to that base unit.
UNITS = {
    "kg": ("kg", 1),
    "gr": ("kg", 1000),
    "g": ("kg", 1000),
    "lt": ("l", 1),
    "l": ("l", 1),
    "ml": ("l", 1000),
    "cc": ("l", 1000),
    "un": ("un", 1),
    "u": ("un", 1),
}
_PACK_SIZE_PATTERN = rf"(?<![0-9])([0-9]++(?:[.,][0-9]++)?) ?((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{Nd}}])"


def _build_ascii_fold_map() -> dict[str, str]:
    """Map every uppercase or accented variant of a-z to lowercase ASCII. The highest such code point is U+212B."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0] for char in map(chr, range(0x212C))
    }
    letters = {
        char: base.lower()
        for char, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return {char: letter for char, letter in letters.items() if char != letter}


_ASCII_FOLD_MAP = _build_ascii_fold_map()


def fold_case_and_accents(text: Column) -> Column:
    """Fold uppercase and accented variants of a-z to lowercase ASCII and strip combining marks."""
    folded = F.translate(
        text, "".join(_ASCII_FOLD_MAP), "".join(_ASCII_FOLD_MAP.values())
    )
    return F.regexp_replace(folded, r"\p{M}+", "")


def words(text: Column) -> Column:
    """Fold case and accents, then return the ASCII alphanumeric tokens of `text` in order."""
    return F.regexp_extract_all(fold_case_and_accents(text), F.lit("[a-z0-9]+"), 0)


def word_set(text: Column) -> Column:
    """Return the distinct tokens of `text`, sorted so that equal sets compare equal as arrays."""
    return F.sort_array(F.array_distinct(words(text)))


def extract_name_words(description: Column) -> Column:
    """Return the product name tokens of a description, excluding the pack size."""
    return F.array_remove(
        words(F.regexp_replace(description, _PACK_SIZE_PATTERN, " ")), "x"
    )


def extract_pack_size(description: Column) -> Column:
    """Return the raw text of the last pack size in a description, such as `2,25 lt`, or null if there is none."""
    return F.try_element_at(
        F.regexp_extract_all(description, F.lit(_PACK_SIZE_PATTERN), 0), F.lit(-1)
    )


def parse_pack_size(pack_size: Column) -> Column:
    """Parse `extract_pack_size` output into a struct of `unit` (kg, l or un) and `quantity`, or null if zero."""
    number = F.replace(
        F.regexp_extract(pack_size, _PACK_SIZE_PATTERN, 1), F.lit(","), F.lit(".")
    ).try_cast("double")
    unit_alias = F.lower(F.regexp_extract(pack_size, _PACK_SIZE_PATTERN, 2))
    unit, divisor = (
        F.map_from_arrays(F.lit(list(UNITS)), F.lit(list(values)))[unit_alias]
        for values in zip(*UNITS.values())
    )
    return F.when(
        number > 0, F.struct(unit.alias("unit"), (number / divisor).alias("quantity"))
    )
