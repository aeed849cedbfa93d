"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the `documents` and
`labels` tables. A stage processes the full output of the previous one, and all but the last preserve the
input schema. `run` materializes each result to the cluster's shared storage, so losing an executor only
requires recomputing part of one stage.

All stages treat null text as empty, never truncate long text, and handle null ids and sources as ordinary
values. Extra columns are passed through until packing, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import queries
from shelfprice.llm.exact_dedup import drop_exact_duplicates
from shelfprice.llm.mixing import apply_mix_plan
from shelfprice.llm.near_dedup import drop_near_duplicates
from shelfprice.llm.toxicity import drop_toxic
from shelfprice.scaling.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop documents scoring 0.7 or more."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (5-word shingle similarity >= 0.75)."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum, up to three times each, and return them in training order."""
    return apply_mix_plan(docs, queries.plan_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including repeats, into chunks and return their token ids and sequence positions.

    The mixing stage's file names sort in training order, so sequences are numbered by input file name.
    """
    return queries.pack_training_documents(docs, order=F.input_file_name())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
