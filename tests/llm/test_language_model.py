"""Tests for exact token counts, GRU probabilities and gradients, and improvement over the unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm import queries
from shelfprice.llm.gru import CLASS_SIZE, END_SYMBOL, NUM_SYMBOLS, Network
from shelfprice.llm.language_model import score_documents
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents, tokenize
from tests.support.frames import assert_same_rows, read_table_rows


def reference_unigram_scores(rows, is_held_out):
    documents = [
        (row[0], is_held_out(row[0]), [*tokenize(row[1]), None]) for row in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in documents if not held_out for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in documents
    ]


@pytest.fixture
def network():
    return Network(5, np.random.default_rng(0).normal(0, 0.7, len(Network(5).weights)))


def reference_sequence_score(network, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(network.hidden)
    previous_symbol = END_SYMBOL
    log_likelihood = 0.0
    for symbol in symbols:
        input_proj = network.inputs[:, previous_symbol]
        hidden_proj = state @ network.recurrent
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, CLASS_SIZE)
        log_likelihood += log_softmax(
            network.classes @ state + network.class_bias[:, 0]
        )[class_id]
        log_likelihood += log_softmax(
            network.members[class_id] @ state + network.member_bias[class_id, :, 0]
        )[member_id]
        previous_symbol = symbol
    return log_likelihood


def test_hidden_state_resets_only_at_document_boundaries(network):
    rng = np.random.default_rng(1)
    lengths = np.array([1, 9000, 2, *rng.integers(1, 40, 600)])
    documents = [
        np.append(rng.integers(1, NUM_SYMBOLS, length - 1), END_SYMBOL)
        for length in lengths
    ]
    expected = [reference_sequence_score(network, symbols) for symbols in documents]
    assert network.log_likelihoods(
        np.concatenate(documents).astype(np.int16), lengths
    ) == pytest.approx(expected)


def test_backpropagation_matches_finite_differences(network):
    symbols = np.array(
        [5, 900, 5, END_SYMBOL, 40, END_SYMBOL, 7, 5, 33, 1000, 5, END_SYMBOL], np.int16
    )
    lengths = np.array([4, 2, 6])
    inputs, targets = (
        sequence.reshape(2, 6).T.copy() for sequence in (np.roll(symbols, 1), symbols)
    )
    gradient, _ = network.gradient(inputs, targets, np.zeros((2, network.hidden)))
    for seed in range(5):
        perturbation = np.random.default_rng(seed).normal(0, 1e-6, len(gradient))
        scores_plus, scores_minus = (
            Network(5, network.weights + sign * perturbation).log_likelihoods(
                symbols, lengths
            )
            for sign in (1, -1)
        )
        assert gradient @ perturbation == pytest.approx(
            (scores_minus - scores_plus).sum() / 2 / len(symbols), rel=1e-5
        )


@pytest.mark.parametrize("common_words", [0, 900, 1 << 18])
def test_edge_cases_match_reference_for_any_common_word_limit(odd_docs, common_words):
    scores = score_documents(
        odd_docs, F.col("doc_id").isin(2, 9, 11), common_words=common_words
    ).collect()
    expected = reference_unigram_scores(
        make_edge_case_documents(), lambda doc_id: doc_id in (2, 9, 11)
    )
    assert_same_rows(
        *(
            sorted((row[:6] for row in rows), key=lambda row: row[5])
            for rows in (scores, expected)
        )
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_learns_word_order(spark):
    rng = random.Random(2)
    cycle = [f"word{i}" for i in range(12)]
    rows = [
        (doc_id, " ".join((cycle * 9)[doc_id % 12 :]), "a") for doc_id in range(400)
    ]
    rows += [
        (400, " ".join(cycle * 4), "a"),
        (401, " ".join(rng.sample(cycle * 4, 48)), "a"),
    ]
    scores = score_documents(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), F.col("doc_id") >= 400
    )
    ordered, shuffled = sorted(scores.filter("held_out").collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.base_score / 4 < ordered.score


def test_tree_averaging_of_model_replicas_matches_flat_averaging(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(doc_id, "a b c " * (doc_id % 5), "a") for doc_id in range(60)],
        DOCUMENT_SCHEMA,
    )
    flat_scores = sorted(score_documents(docs, F.lit(False)).collect())
    monkeypatch.setattr("shelfprice.llm.language_model._FAN_IN", 2)
    tree_scores = sorted(score_documents(docs, F.lit(False)).collect())
    assert [row.score for row in tree_scores] == pytest.approx(
        [row.score for row in flat_scores], rel=1e-3
    )


def test_empty_training_set(spark, no_docs):
    assert score_documents(no_docs, F.lit(False)).collect() == []
    (row,) = score_documents(
        spark.createDataFrame([(1, "a b", "a")], DOCUMENT_SCHEMA), F.lit(True)
    ).collect()
    assert row[:-1] == (1, True, 3, 0, 0, 0.0) and math.isfinite(row.score)


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    scores = queries.language_model_scores(spark, sample_dir).collect()
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows([row[:-1] for row in scores], expected)
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )
