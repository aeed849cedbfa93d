"""Corpus operators configured with production settings, run over a directory of Parquet tables.

Each query is a function of `(spark, data_dir)`. The directory contains `documents` (doc_id, text, source),
`labels` (doc_id, toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.documents import doc_id, url_host
from shelfprice.llm.embedding_dedup import embedding_duplicates
from shelfprice.llm.exact_dedup import exact_duplicates
from shelfprice.llm.language_model import score_documents
from shelfprice.llm.line_dedup import drop_boilerplate_lines, extract_visible_text
from shelfprice.llm.mixing import (
    build_cyclic_schedule,
    sort_by_training_order,
    plan_mix,
)
from shelfprice.llm.near_dedup import near_duplicates
from shelfprice.llm.packing import pack_documents
from shelfprice.llm.pii import RULE_BASED_KINDS, detect_pii
from shelfprice.llm.toxicity import ToxicityModel, fit_toxicity
from shelfprice.llm.url_filter import judge_urls

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Source weights at the start, middle and end of training (means 5, 2 and 1). High weights decay and low ones ramp up.
WEIGHT_CURVES = ((6.5, 5.0, 3.5), (1.5, 2.5, 1.5), (0.5, 0.75, 2.0))
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's rule-based PII spans, and list all its spans as `kind:start:end`."""
    pii_df = detect_pii(read_corpus_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL, allowing URLs that match no rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with recurrent and unigram language models, holding one seventh out of training."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out=_is_in_fold(2, of=7)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    return pack_training_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum uses from each document, ordered by first training position."""
    plan = sort_by_training_order(
        plan_curriculum(read_corpus_table(spark, data_dir, "documents"))
    )
    return plan.withColumn("first_position", F.get("positions", 0)).drop(
        "positions", "doc_key"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, dropping lines found on more than 5% (and at least 3) of its host's pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate_lines(texts, max_ratio=0.05, min_pages=3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag the one third whose labels were held out of training."""
    score = train_toxicity_model(spark, data_dir).score(F.col("text"))
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        doc_id(), _is_label_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the training split of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_label_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def plan_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a data mix weighted by `WEIGHT_CURVES`, with the same word count as `docs` and at most three epochs."""
    return plan_mix(
        docs, build_cyclic_schedule(docs, WEIGHT_CURVES), share=1.0, max_epochs=3
    )


def pack_training_documents(
    docs: DataFrame, order: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` into sequences using the tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, order
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_label_held_out() -> Column:
    return _is_in_fold(1, of=3)


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
