"""Document scoring with a GRU language model trained on the corpus itself.

Spark counts every word in the training texts. The most frequent words each get their own network symbol.
All others share one symbol per suffix bucket, and split its probability in proportion to their smoothed
counts. The model is therefore a distribution over all words, with no vocabulary cutoff, and is
comparable to the add-one unigram baseline reported alongside it.

Training makes one pass over the training texts, in a few phases. In each phase, every task trains a copy
of the network on its partition, and the weights are averaged by tree aggregation.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.batches import (
    Batches,
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
)
from shelfprice.llm.documents import doc_id, text_or_empty
from shelfprice.llm.gru import END_SYMBOL, NUM_SYMBOLS, Network, Trainer
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import keeps_only_result, materialize

# (hash buckets, learning rate) for each phase. Training texts are hashed into eight buckets.
_TRAINING_PHASES = (((0,), 0.02), ((1, 2), 0.01), ((3, 4, 5, 6, 7), 0.005))
_NUM_SUFFIX_BUCKETS = 251
_NUM_WORD_SYMBOLS = NUM_SYMBOLS - _NUM_SUFFIX_BUCKETS
_MAX_COMMON_WORD_LENGTH = 64
_BINS_PER_DOUBLING = 8
_FAN_IN = 32
_SLICE_BYTES = 4 << 20
_WEIGHT_SUM_SCHEMA = "tokens long, weights binary"
_PARTIAL_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """Word statistics sent to every task: counts of the common `words` and aggregates for the rest.

    `words` starts with the end token, followed by the words in descending frequency. `masses` holds the
    sum of add-one smoothed counts per symbol. `tokens` and `distinct` are the total and distinct token counts.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index among the common words (-1 if absent) and its symbol."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        has_own_symbol = (indices >= 0) & (indices < _NUM_WORD_SYMBOLS)
        return indices, np.where(
            has_own_symbol, indices, _NUM_WORD_SYMBOLS + _suffix_buckets(words)
        ).astype(np.int16)

    def for_training(self) -> "Vocabulary":
        """Return the subset of the vocabulary needed to map words to symbols."""
        words = pa.array(self.words[:_NUM_WORD_SYMBOLS].to_pylist())
        return Vocabulary(
            words,
            self.counts[:_NUM_WORD_SYMBOLS].copy(),
            self.masses,
            self.tokens,
            self.distinct,
        )


@keeps_only_result
def score_documents(
    docs: DataFrame,
    held_out: Column,
    hidden: int = 16,
    common_words: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows (`doc_id`, `text`) for which `held_out` is not true, and score all rows.

    Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end token. Returns one row
    per row of `docs`: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    the add-one unigram `base_score`, and the network's `score`. Both scores are log10 probabilities of the
    full text. `hidden` is the hidden state size. Counts for at most `common_words` words are broadcast,
    and the remaining counts are looked up with a join.

    Null or blank text consists of just the end token, and long texts are not truncated. Duplicate rows each
    count, and null ids are passed through. Without training texts, no token is known and the base score is 0.
    Other columns are ignored, and empty input produces an empty result. The network weights depend on how
    `docs` is partitioned, but the counts do not.
    """
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_or_empty()
    )
    train_df = texts.filter(~F.col("held_out"))
    partial_counts = train_df.select("text").mapInArrow(
        _count_words, "word string, ending int, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(word_counts, common_words)
    network = _train(
        train_df,
        vocabulary.for_training(),
        Network.untrained(hidden, vocabulary.masses, seed),
    )

    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    scored = texts.mapInArrow(
        partial(
            _score_partition,
            shared=broadcast_vocab,
            hidden=hidden,
            weights=network.weights,
        ),
        _PARTIAL_SCORE_SCHEMA,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Rare words were scored as unseen. Their actual counts add the same correction to both scores.
    rare_counts = lookup_join(
        scored.select("row", F.explode("rare").alias("word")),
        word_counts.drop("ending"),
        ["word"],
    )
    corrections = rare_counts.groupBy("row").agg(
        F.count("*").alias("seen"), F.sum(F.log10(F.col("count") + 1)).alias("gain")
    )
    with_corrections = scored.join(corrections, "row", "left").fillna(
        0, ["seen", "gain"]
    )
    return with_corrections.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("seen")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("gain")).alias("base_score"),
        (F.col("score") + F.col("gain")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercased words and append the empty string as its end token."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    distinct = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([""])])
    return TokenizedTexts(
        words.offsets + np.arange(len(words.offsets)), codes, distinct
    )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash words into `_NUM_SUFFIX_BUCKETS` buckets by their last two bytes, which hint at language and punctuation."""
    padded = pc.binary_join_element_wise(b"\0\0", words.cast(pa.binary()), b"")
    suffixes = pc.binary_slice(padded, -2).buffers()[2]
    return (np.frombuffer(suffixes, "<u2", len(words)) * np.uint32(40503) >> 8).astype(
        np.int32
    ) % _NUM_SUFFIX_BUCKETS


def _count_words(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes)
        word_counts = pa.record_batch(
            {
                "word": tokens.distinct,
                "ending": _suffix_buckets(tokens.distinct),
                "count": counts,
            }
        )
        yield word_counts.filter(counts > 0)


def _build_vocabulary(word_counts: DataFrame, common_words: int) -> Vocabulary:
    """Build the vocabulary, selecting common words with a count histogram whose size is independent of the corpus."""
    words = word_counts.filter(F.col("word") != "")
    count = F.col("count")
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    count_bin = F.when(
        is_short, F.floor(F.log2(count) * _BINS_PER_DOUBLING) + 1
    ).otherwise(0)
    histogram = (
        words.groupBy(count_bin, "ending").agg(F.count("*"), F.sum(count)).toArrow()
    )
    bins, suffix_buckets, distinct_counts, token_counts = (
        column.to_numpy() for column in histogram.columns
    )
    words_at_or_above_bin = np.cumsum(np.bincount(bins, distinct_counts)[::-1])[::-1]
    common_table = words.filter(
        count_bin >= max(1, int((words_at_or_above_bin > common_words).sum()))
    ).toArrow()
    common_table = common_table.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    num_end_tokens = (
        word_counts.filter(F.col("word") == "").agg(F.sum(count)).first()[0] or 0
    )

    top_words = common_table[: _NUM_WORD_SYMBOLS - 1]
    top_masses = top_words["count"].to_numpy() + 1
    suffix_masses = np.bincount(
        suffix_buckets, distinct_counts + token_counts, _NUM_SUFFIX_BUCKETS
    )
    suffix_masses = suffix_masses - np.bincount(
        top_words["ending"].to_numpy(), top_masses, _NUM_SUFFIX_BUCKETS
    )
    # Unused symbols get a negligible mass, and each suffix bucket reserves one count for unseen words.
    masses = np.concatenate([np.full(_NUM_WORD_SYMBOLS, 1e-6), suffix_masses + 1])
    masses[END_SYMBOL], masses[1 : 1 + len(top_words)] = num_end_tokens + 1, top_masses
    return Vocabulary(
        pa.concat_arrays(
            [pa.array([""]), *common_table["word"].cast(pa.string()).chunks]
        ),
        np.concatenate([[num_end_tokens], common_table["count"].to_numpy()]),
        masses,
        int(token_counts.sum()) + num_end_tokens,
        int(distinct_counts.sum()) + (num_end_tokens > 0),
    )


def _train(train_df: DataFrame, vocabulary: Vocabulary, network: Network) -> Network:
    num_tasks = train_df.rdd.getNumPartitions()
    for buckets, rate in _TRAINING_PHASES:
        phase_df = train_df.filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(8)).isin(*buckets)
        ).select("text")
        train_fn = partial(
            _train_partition,
            vocabulary=vocabulary,
            hidden=network.hidden,
            weights=network.weights,
            rate=rate,
        )
        weight_sums = phase_df.mapInArrow(train_fn, _WEIGHT_SUM_SCHEMA)
        num_partitions = num_tasks
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            weight_sums = weight_sums.repartition(num_partitions).mapInArrow(
                _sum_weights, _WEIGHT_SUM_SCHEMA
            )
        for total in _sum_weights(weight_sums.toArrow().to_batches()):
            weights = (
                np.frombuffer(total["weights"][0].as_py()) / total["tokens"][0].as_py()
            )
            network = Network(network.hidden, weights.astype(np.float32))
    return network


def _train_partition(
    batches: Batches,
    vocabulary: Vocabulary,
    hidden: int,
    weights: np.ndarray,
    rate: float,
) -> Batches:
    """Train a copy of the network and yield its weights scaled by the token count, for weighted averaging."""
    network = Network(hidden, weights.copy())
    num_tokens = 0
    trainer = Trainer(network, rate)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        trainer.learn(vocabulary.look_up(tokens.distinct)[1][tokens.codes])
        num_tokens += len(tokens.codes)
    if num_tokens:
        yield pa.record_batch(
            {
                "tokens": [num_tokens],
                "weights": [(network.weights.astype(float) * num_tokens).tobytes()],
            }
        )


def _sum_weights(batches: Batches) -> Batches:
    num_tokens, weight_sum = 0, 0.0
    for batch in batches:
        num_tokens += sum(batch["tokens"].to_pylist())
        weight_sum = sum(
            (np.frombuffer(partial_sum.as_py()) for partial_sum in batch["weights"]),
            weight_sum,
        )
    if num_tokens:
        yield pa.record_batch(
            {"tokens": [num_tokens], "weights": [weight_sum.tobytes()]}
        )


def _score_partition(
    batches: Batches, shared: Broadcast, hidden: int, weights: np.ndarray
) -> Batches:
    """Score documents, treating words outside the broadcast vocabulary as unseen and listing them in `rare`."""
    network = Network(hidden, weights)
    for batch in batches:
        symbols, score_batches = zip(
            *(
                _compute_count_scores(chunk, shared.value)
                for chunk in slice_text_batches([batch], _SLICE_BYTES)
            )
        )
        count_scores = pa.concat_batches(score_batches)
        symbol_log_probs = network.log_likelihoods(
            np.concatenate(symbols), count_scores["n_tokens"].to_numpy()
        ) / math.log(10)
        scores = pa.array(count_scores["score"].to_numpy() + symbol_log_probs)
        yield count_scores.set_column(
            count_scores.schema.get_field_index("score"), "score", scores
        )


def _compute_count_scores(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the symbols for a batch of documents and the score components that depend only on word counts."""
    tokens = _tokenize(batch["text"])
    indices, symbols = vocabulary.look_up(tokens.distinct)
    counts = np.where(indices >= 0, vocabulary.counts[indices], 0)
    is_rare = indices < 0

    def sum_per_doc(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(values[tokens.codes], tokens.offsets[:-1], dtype=dtype)

    rare_words = tokens.distinct.take(tokens.codes[is_rare[tokens.codes]])
    return symbols[tokens.codes], pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": sum_per_doc(counts > 0, np.int64),
            "base_score": sum_per_doc(
                np.log10((counts + 1) / (vocabulary.tokens + vocabulary.distinct + 1)),
                float,
            ),
            "score": sum_per_doc(
                np.log10((counts + 1) / vocabulary.masses[symbols]), float
            ),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(sum_per_doc(is_rare, np.int64)).astype(np.int32),
                rare_words,
            ),
        }
    )
