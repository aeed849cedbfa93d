"""Data source mixing with target weights that change over the course of training.

Training runs from position 0 to position 1, and a schedule defines each source's weight at every position.
The integral of a source's weight determines how many words it contributes. The integral up to a position
is its cumulative demand, and inverting it gives the training position of each of its words. Uses only
built-in DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.documents import (
    WHITE_SPACE,
    doc_key,
    deduplicate_by_key,
    text_or_empty,
)
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.scaling.ranking import number_rows
from shelfprice.scaling.workspace import keeps_only_result, materialize


def build_cyclic_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `curves` round-robin to the sources of `docs`, sorted by code point with nulls last."""
    numbered_sources = number_rows(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "number"
    )
    curve_array = F.array(
        *(F.lit([float(weight) for weight in curve]) for curve in curves)
    )
    return numbered_sources.select(
        "source", curve_array[(F.col("number") - 1) % len(curves)].alias("weights")
    )


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times and at which training positions each (`doc_id`, `text`, `source`) is sampled.

    `schedule` has one row per `source`, with `weights` at evenly spaced positions, linearly interpolated.
    The word budget is the fraction `share` of all words, allocated to sources by mean weight. Each source is
    capped at `max_epochs` times its size, and the excess is redistributed to the others. Every epoch reads a
    source in the same order, determined by `seed`, and a document is included in full if its midpoint falls
    before the target. A source therefore misses its target by at most half a document, regardless of partitioning.

    Returns one row per row of `docs`: `doc_id`, `size` in words, `source_size`, `target`, `taken` (words
    sampled), `positions` (one per occurrence in training), `source` and `doc_key`.

    Null or blank text has size 0 and is never sampled. Null is treated as a regular source. Sources without
    a schedule are not sampled, and null or negative weights count as 0. Duplicate rows and rows with a null
    id are treated as separate documents. Other columns are ignored, and empty input produces an empty result.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share cannot be negative, and at least one epoch must be allowed."
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(doc_key(), _source_join_key(), word_count.alias("size"))
    )

    # Slice each source by the leading bits of the sort key, so no single task scans a whole source.
    sort_key = F.xxhash64("doc_key", F.lit(seed))
    slice_bits = (4 * get_parallelism(docs.sparkSession)).bit_length()
    sliced_docs = doc_sizes.withColumns(
        {"turn": sort_key, "slice": F.shiftright(sort_key, 64 - slice_bits)}
    )
    slice_sizes = materialize(
        sliced_docs.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    )
    slice_offsets = slice_sizes.select(
        "origin",
        "slice",
        _cumulative_words_before(["origin"], ["slice"]).alias("slice_start"),
    )
    slice_offsets = lookup_join(
        slice_offsets,
        _compute_source_targets(slice_sizes, schedule, share, max_epochs),
        ["origin"],
    )
    sliced_docs = sliced_docs.withColumn(
        "in_slice", _cumulative_words_before(["origin", "slice"], ["turn", "doc_key"])
    )

    midpoint = F.col("slice_start") + F.col("in_slice") + F.col("size") / 2
    epoch_offsets = F.transform(
        F.lit(list(range(max_epochs))),
        lambda epoch: epoch * F.col("source_size") + midpoint,
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_offsets, lambda offset: _position_at_progress(offset / F.col("target"))
    )
    plan = sliced_docs.join(slice_offsets, ["origin", "slice"]).withColumn(
        "positions", positions
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return plan.select(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "positions",
        "origin.source",
        "doc_key",
    )


def sort_by_training_order(plan: DataFrame) -> DataFrame:
    """Range-sort a plan by each document's first training position, with unsampled documents last."""
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_key")


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of `docs` with all their columns, once per position in `plan`, range-sorted by position."""
    doc_positions = plan.filter("taken > 0").select(
        F.struct("doc_key", "source").alias("key"), "positions"
    )
    sampled_docs = lookup_join(
        doc_positions, deduplicate_by_key(docs, F.struct(doc_key(), "source")), ["key"]
    )
    return (
        sampled_docs.withColumn("position", F.explode("positions"))
        .orderBy("position", "key")
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("origin")


def _cumulative_words_before(
    partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's `weights`, cumulative `demand` at each knot (trapezoidal rule), and mean `weight`."""
    clipped_weights = F.transform(
        F.col("weights").cast("array<double>"),
        lambda weight: F.greatest(weight, F.lit(0.0)),
    )
    knots = F.when(
        F.size(clipped_weights) == 1, F.concat(clipped_weights, clipped_weights)
    ).otherwise(clipped_weights)
    curves = (
        schedule.filter(F.size("weights") > 0)
        .groupBy(_source_join_key())
        .agg(F.max(knots).alias("weights"))
    )
    weights = F.col("weights")
    num_segments = F.size("weights") - 1
    demand = F.aggregate(
        F.sequence(F.lit(1), num_segments),
        F.lit([0.0]).cast("array<double>"),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return curves.withColumn("demand", demand).withColumn(
        "weight", F.element_at("demand", -1) / num_segments
    )


def _compute_source_targets(
    slice_sizes: DataFrame, schedule: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the sources below their cap absorb the remaining budget.
    """
    source_sizes = slice_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedule(schedule), "origin", "left").fillna(
            {"weight": 0.0}
        )
    )
    max_words = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _position_at_progress(progress: Column) -> Column:
    """Return the training position at which a source reaches the fraction `progress` (below 1) of its total demand.

    The weight is linear within each schedule segment, so inverting the cumulative demand means solving a quadratic.
    """
    weights = F.col("weights")
    demand = F.col("demand")
    num_segments = F.size(weights) - 1
    target_area = progress * F.element_at(demand, -1)
    segment = F.size(F.filter(demand, lambda area: area < target_area)) - 1
    remaining_area = target_area - demand[segment]
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    segment_fraction = (
        2
        * remaining_area
        / (
            start_weight
            + F.sqrt(
                F.greatest(
                    start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
                )
            )
        )
    )
    return (segment + segment_fraction) / num_segments
