"""Document conventions shared by the operators, and helpers that apply their keep/drop decisions to a corpus.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Ids may be duplicated or
null, so decisions identify a document by `doc_key`: its id together with a hash of its text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
# Captures the host and the path of a URL.
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text`, with null replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Return a non-null composite key that distinguishes documents with duplicate or null ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no match."""
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no match."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return (`key`, `row`) with one full row of `docs` per key: the first when ordered by its non-text columns."""
    # Keys read from storage have nullable fields. Joining one to a non-nullable key would add a cast and
    # reshuffle all the text.
    [(_, nullable_type)] = docs.select(key).dtypes
    rows = docs.select(key.cast(nullable_type).alias("key"), F.struct("*").alias("row"))
    window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        rows.withColumn("repeat", F.row_number().over(window))
        .filter("repeat = 1")
        .drop("repeat")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `decisions`, unmodified and deduplicated by `doc_key`."""
    kept_keys = decisions.filter("kept").select(F.col("doc_key").alias("key"))
    return (
        deduplicate_by_key(docs, doc_key())
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )


def with_component_roots(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `root` of each `id` from the result of `connected_components`. An isolated id is its own root."""
    joined = members.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("root", F.coalesce("root", "id"))


def with_component_min_rank(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add `leader`, the minimum `rank` in each connected component. `members` must have one row per `id`."""
    with_roots = materialize(with_component_roots(members, components))
    return lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("rank").alias("leader")),
        ["root"],
    ).drop("root")
