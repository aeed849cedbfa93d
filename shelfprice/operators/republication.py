"""Detect republished data by diffing consecutive archives and finding exact duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.ranking import forward_fill
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import PRICE, PRODUCT_KEY


def count_archive_changes(archives: DataFrame, records: DataFrame) -> DataFrame:
    """Count the changes in minimum prices between each archive and the previous archive from the same market.

    `archives` lists the readable archives, and `records` their valid product records. An archive with
    no changes is flagged as `stale`.
    """
    pairs = materialize(_with_previous_archive(archives))
    # Each archive's records are used twice: as the new side of its own pair and as the old side of the next.
    pair_members = pairs.select(
        F.col("archive_id").alias("pair"),
        F.explode(F.array("archive_id", "previous_archive_id")).alias("archive_id"),
    )
    is_new = F.col("archive_id") == F.col("pair")
    old, new = F.col("old"), F.col("new")
    change_conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "repriced": old != new,
        "same_price": old == new,
    }
    change_counts = (
        lookup_join(records, pair_members, ["archive_id"])
        .groupBy("pair", *PRODUCT_KEY)
        .agg(
            F.min(F.when(~is_new, F.col(PRICE))).alias("old"),
            F.min(F.when(is_new, F.col(PRICE))).alias("new"),
        )
        .groupBy(F.col("pair").alias("archive_id"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    compared = pairs.join(change_counts, "archive_id", "left").fillna(
        0, list(change_conditions)
    )
    return compared.withColumn(
        "stale", F.col("added") + F.col("removed") + F.col("repriced") == 0
    )


def repeated_deliveries(deliveries: DataFrame, id_column: str) -> DataFrame:
    """Return byte-identical duplicates of earlier deliveries, each with the id and landing time of the original.

    Only a SHA-256 digest of `content` is shuffled. Duplicates are joined to the earliest delivery, not to each other.
    """
    digests = materialize(
        deliveries.select(
            F.col(id_column).alias("delivery_id"),
            "landed_at",
            F.octet_length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("landed_at", "delivery_id")).alias("original")
    )
    duplicates = lookup_join(digests, originals, ["digest"]).filter(
        F.col("delivery_id") != F.col("original.delivery_id")
    )
    return duplicates.select(
        "delivery_id",
        "landed_at",
        "size_bytes",
        F.col("original.delivery_id").alias("original_id"),
        F.col("original.landed_at").alias("original_landed_at"),
    )


def _with_previous_archive(archives: DataFrame) -> DataFrame:
    with_previous = forward_fill(
        archives.select("archive_id", "market_id", "landed_at"),
        keys=["market_id"],
        order=["landed_at", "archive_id"],
        value=F.col("archive_id"),
        name="previous_archive_id",
        include_current=False,
    )
    return with_previous.filter(F.col("previous_archive_id").isNotNull()).drop(
        "landed_at"
    )
