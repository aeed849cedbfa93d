"""Tests that the toxicity classifier detects insults anywhere in a text without flagging identity terms."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from shelfprice.llm import queries
from shelfprice.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import read_table_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels with two identity terms only in toxic texts and two only in clean ones."""
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 4 == 0
        identity_term = rng.choice(
            ["gay", "muslim", "other"]
            if is_toxic
            else ["straight", "christian", "other"]
        )
        descriptor = rng.choice(
            ["idiots", "morons", f"rude{doc_id}"]
            if is_toxic
            else ["kind", "here", f"nice{doc_id}"]
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, 10, 300)} those {identity_term} people are {descriptor}",
                "a",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return spark.createDataFrame(docs, DOCUMENT_SCHEMA), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def score_texts(spark, model, *texts):
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [score for (score,) in texts_df.select(model.score(F.col("text"))).collect()]


def test_identity_term_swapping_removes_false_positives(spark, biased, model):
    benign_texts = [
        "those gay people are friends",
        "those muslim people are friends",
        "those straight people are friends",
    ]
    baseline_scores = score_texts(
        spark, fit_toxicity(*biased, invariance=0), *benign_texts
    )
    regularised_scores = score_texts(spark, model, *benign_texts)
    assert min(baseline_scores[:2]) > 0.7 > baseline_scores[2]
    assert (
        max(regularised_scores) < 0.3
        and max(regularised_scores) - min(regularised_scores) < 0.05
    )
    assert (
        min(
            score_texts(
                spark,
                model,
                "those gay people are idiots",
                "those straight people are morons",
            )
        )
        > 0.7
    )


def test_detects_insult_in_long_text(spark, model):
    insult = "people are IDIOTS,morons!"
    filler = "calm words " * 200_000
    short_score, long_score, clean_score = score_texts(
        spark, model, insult, filler + insult, filler
    )
    assert short_score == long_score > 0.7 > clean_score


def test_detects_unseen_insult_variants_but_ignores_isolated_match(spark):
    # The insult and its suffixes are synthetic. Each variant occurs only once.
    rows = [
        (
            n,
            generate_text(n, 30, 300)
            + (f" grumblo{n}a grumblo{n}b" if n % 5 == 0 else ""),
            "a",
        )
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    fitted_model = fit_toxicity(spark.createDataFrame(rows, DOCUMENT_SCHEMA), labels)
    diverse_text = " ".join(f"{number}th" for number in range(2000))
    toxic_score, isolated_score = score_texts(
        spark,
        fitted_model,
        "such grumblos and grumbloes",
        f"{diverse_text} grumblology",
    )
    assert toxic_score > 0.7 and isolated_score < 0.1


def test_detects_unseen_insult_variants_at_any_position_in_diverse_text(spark):
    # The insult and its suffixes are synthetic. Each variant occurs only once.
    rows = [
        (
            n,
            generate_text(n, 30, 300)
            + (f" grumblo{n}a grumblo{n}b" if n % 5 == 0 else ""),
            "a",
        )
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    fitted_model = fit_toxicity(spark.createDataFrame(rows, DOCUMENT_SCHEMA), labels)
    insult = "such grumblos and grumbloes"
    filler_words = [f"{number}th" for number in range(2000)]
    toxic_texts = [
        " ".join([*filler_words[:position], insult, *filler_words[position:]])
        for position in [*range(300), 1000, 1999, 2000]
    ]
    clean_score, insult_score, *toxic_scores = score_texts(
        spark, fitted_model, " ".join(filler_words), insult, *toxic_texts
    )
    assert min(toxic_scores) > 0.7 and clean_score < 0.1
    assert toxic_scores == pytest.approx([insult_score] * len(toxic_texts))


def test_edge_case_rows(spark, odd_docs, model):
    labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, None),
        (5, 1),
        (5, 0),
        (10, 1),
        (11, 1),
        (13, 0),
        (13, 0),
        (99, 1),
    ]
    fitted_model = fit_toxicity(
        odd_docs, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    scores = score_texts(
        spark, fitted_model, *(text for _, text, _ in make_edge_case_documents())
    )
    assert (
        all(0 < score < 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    filtered_df = drop_toxic(odd_docs, model, 0.7)
    assert filtered_df.dtypes == odd_docs.dtypes and filtered_df.count() == len(
        make_edge_case_documents()
    )


def test_too_few_labels(spark, biased, no_docs):
    docs, labels = biased
    assert score_texts(spark, fit_toxicity(no_docs, labels), "idiots") == [0.5]
    assert (
        score_texts(spark, fit_toxicity(docs, labels.filter("toxic = 0")), "idiots")[0]
        < 0.01
    )
    assert (
        drop_toxic(no_docs, fit_toxicity(docs, labels, max_examples=5), 0.7).collect()
        == []
    )


def test_query_precision_and_recall_on_held_out_labels(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(larger_sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_positives, false_negatives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) > 0.95
        and true_positives / (true_positives + false_negatives) > 0.9
    )
