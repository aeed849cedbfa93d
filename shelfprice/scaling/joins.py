"""Skew-aware joins that salt hot keys on the larger side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.scaling.partitioning import (
    estimate_size_bytes,
    is_narrow_scan,
    get_parallelism,
)
from shelfprice.scaling.workspace import materialize

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SLICE = 200_000
# Maximum number of keys to salt. Any less frequent key has under 0.01% of the rows and is joined unsalted.
HEAVIEST_KEYS = 10_000

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_TYPICAL_ROW_BYTES = 50
_SAMPLED_PER_SLICE = 100
_SIZE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether `df` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    may_broadcast: bool = True,
) -> DataFrame:
    """Equi-join `facts`, which may be skewed, to `lookup`. `how` is inner, left, left_semi or left_anti.

    If the lookup is estimated to fit the broadcast threshold, Spark picks the join strategy and may revise
    it from runtime statistics. Otherwise, every key with more than `rows_per_slice` fact rows is salted.
    By default, only facts scanned directly from a table are sampled for hot keys. Derived facts would be
    computed twice, so they rely on AQE skew join handling. AQE detects skew by bytes, so lower `rows_per_slice`
    when each fact row is expensive or has a high fan-out: derived facts are then materialized and sampled too.
    The result always matches a regular join.

    Materialize a lookup that fans out its input rows before passing it here, so that its size is measured
    rather than estimated. Disable `may_broadcast` if either side may be much larger in memory than the
    compressed file size that Spark uses as its estimate. Neither side is then collected to the driver.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A lookup join cannot be of type {how!r}.")
    keys = list(keys)
    if not (may_broadcast and fits_broadcast(lookup)) and _worth_sampling(
        facts, rows_per_slice
    ):
        facts = facts if is_narrow_scan(facts) else materialize(facts)
        hot_keys = _hot_keys(facts, keys, rows_per_slice)
        if not hot_keys.isEmpty():
            return _salted_join(facts, lookup, keys, how, hot_keys)
    return facts.join(lookup if may_broadcast else lookup.hint("merge"), keys, how)


def _worth_sampling(facts: DataFrame, rows_per_slice: int) -> bool:
    is_large = estimate_size_bytes(facts) > rows_per_slice * _TYPICAL_ROW_BYTES
    return is_large and (rows_per_slice < ROWS_PER_SLICE or is_narrow_scan(facts))


def _hot_keys(facts: DataFrame, keys: list[str], rows_per_slice: int) -> DataFrame:
    """Return up to `HEAVIEST_KEYS` keys exceeding `rows_per_slice` rows, with their salt bucket count in `_slices`.

    Counts are estimated from a sample. Sampling error can unbalance the buckets but never changes the join result.
    """
    fraction = min(1.0, _SAMPLED_PER_SLICE / rows_per_slice)
    key_counts = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    top_keys = (
        key_counts.filter(F.col("_rows") > rows_per_slice)
        .orderBy(F.desc("_rows"))
        .limit(HEAVIEST_KEYS)
    )
    num_buckets = F.least(
        F.ceil(F.col("_rows") / rows_per_slice),
        F.lit(4 * get_parallelism(facts.sparkSession)),
    )
    return materialize(top_keys.select(*keys, num_buckets.alias("_slices")))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Join by splitting each hot key's facts into salt buckets and replicating its lookup rows to every bucket."""

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    num_buckets = F.coalesce("_slices", F.lit(1))
    # Hash the row's values for a deterministic salt, so a retried task assigns each row to the same bucket.
    salted_facts = with_salt(facts, F.pmod(F.xxhash64(*facts.columns), num_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, parsed from a setting such as 10485760b, 64MB or -1."""
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    number = setting.rstrip("kmgtp")
    return int(number) * _SIZE_UNITS[setting.removeprefix(number)]
