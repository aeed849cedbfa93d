"""Substring matching of descriptions against search terms with SQL wildcards.

`%` matches any sequence of characters, `_` matches a single character, and a backslash escapes any
character that follows it. Spark's LIKE rejects most such escapes and backtracks heavily on multiple
`%` wildcards, so terms are translated to regular expressions that avoid both problems. For a literal
term, the translation is constant-folded during query planning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LITERAL_RUN_PATTERN = r"(?:[^\\%_]++|\\.)++"


def extract_literal_text(term: Column) -> Column:
    """Return the unescaped literal segments between the term's wildcards, joined by spaces."""
    segments = F.regexp_extract_all(
        _wrap_in_wildcards(term), F.lit(f"(?s){_LITERAL_RUN_PATTERN}"), 0
    )
    return F.regexp_replace(F.array_join(segments, " "), r"(?s)\\(.)", "$1")


def wildcard_to_regex(term: Column) -> Column:
    """Translate the term to a regex, or return null if a substring check on its literal text is sufficient."""
    pattern = _wrap_in_wildcards(term)
    regex = F.regexp_replace(pattern, r"(?s)(\\\p{Punct})|\\(.)", "$1$2")
    # Wrap literal punctuation in character classes, so any % or _ not followed by ] is a wildcard.
    regex = F.regexp_replace(regex, r"\\(\p{Punct})|([\p{Punct}&&[^%_]])", r"[\\$1$2]")
    regex = F.regexp_replace(regex, r"_(?!\])", ".")
    # The earliest match of each segment between two % is sufficient, so use atomic groups to avoid backtracking.
    regex = F.regexp_replace(regex, r"%++(?!\])", ")(?>.*?")
    is_substring_search = pattern.rlike(rf"(?s)\A%++(?:{_LITERAL_RUN_PATTERN}%++)?\z")
    return F.when(
        ~is_substring_search, F.concat(F.lit(r"(?s)\A(?>"), regex, F.lit(r"\z)"))
    )


def matches(text: Column, literal: Column, regex: Column) -> Column:
    """Check whether `text` matches a term, given its `extract_literal_text` and `wildcard_to_regex` results."""
    return F.when(regex.isNull(), text.contains(literal)).otherwise(
        F.rlike(text, regex)
    )


def _wrap_in_wildcards(term: Column) -> Column:
    return F.concat(F.lit("%"), term, F.lit("%"))
