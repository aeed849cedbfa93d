"""Tests that sequence packing includes every token exactly once and is as dense as standard best-fit decreasing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfprice.llm import queries
from shelfprice.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    build_training_sequences,
)
from shelfprice.llm.tokenizing import Encoder
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text
from tests.support.frames import assert_same_rows, read_table_rows

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_pieces(rows, window):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), window):
            piece = token_ids[start : start + window]
            pieces.append((doc_id, start, len(piece), len(token_ids), piece.tobytes()))
    return pieces


def get_sequence_lengths(pieces, window):
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous and none overflows."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


@given(st.lists(st.integers(1, 20), max_size=60), st.sampled_from([20, 31, 32]))
def test_segment_tree_matches_naive_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
        free_space = [space for space in free_space if space < capacity]
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(free_space)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    edge_cases = [
        " ",
        "\n",
        "\v",
        "\x1c",
        "\xa0",
        "\u0301",
        "Σ",
        "İ",
        "\u0958",
        "a",
        ".",
        ",",
        "'s",
        "<|endoftext|>",
    ]
    fragments = st.sampled_from(edge_cases) | st.text(max_size=4)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=8).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_tokenizer(texts):
        offsets, token_ids = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_rows(odd_docs):
    pieces = pack_documents(odd_docs, TOKENIZER_PATH, end_id=2)
    assert_same_rows(
        pieces.drop("sequence_id", "offset"),
        reference_pieces(make_edge_case_documents(), 4096),
    )
    get_sequence_lengths(pieces.collect(), 4096)


def test_packing_stays_dense_with_small_pools_and_partitions(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 23), "a") for doc_id in range(400)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(20)
    pieces = pack_documents(
        docs, TOKENIZER_PATH, end_id=2, window=256, pool_tokens=2000
    )
    assert_same_rows(pieces.drop("sequence_id", "offset"), reference_pieces(rows, 256))
    assert np.mean(get_sequence_lengths(pieces.collect(), 256)) > 0.96 * 256


@pytest.mark.parametrize(("words", "padding"), [(7, 0), (8, 7), (15, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, padding):
    pieces = pack_documents(
        spark.createDataFrame([(1, "a " * words, "a")], DOCUMENT_SCHEMA),
        TOKENIZER_PATH,
        end_id=2,
        window=16,
    )
    (sequence,) = build_training_sequences(pieces, window=16, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4")[words:].tolist() == [2] + [9] * padding


def test_sequences_follow_custom_sort_order(spark):
    docs = spark.range(4, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text")
    )
    pieces = pack_documents(
        docs,
        TOKENIZER_PATH,
        end_id=2,
        window=4,
        order=(9 - F.col("doc_id")).cast("string"),
    )
    assert_same_rows(
        pieces.select("doc_id", "sequence_id"), [(0, 3), (1, 2), (2, 1), (3, 0)]
    )


def test_empty_table(no_docs):
    assert pack_documents(no_docs, TOKENIZER_PATH, end_id=2).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:3], zlib.crc32(piece[4]), piece[3])
        for piece in reference_pieces(rows, 4096)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert np.mean(get_sequence_lengths(pieces, 4096)) > 0.99 * 4096
