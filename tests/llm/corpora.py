"""Small synthetic corpora and helpers for tests."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row doc_key kept size score count node root target taken positions position repeat window order spans"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, length, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def tokenize(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank and very long texts, ties, duplicate rows and duplicate IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\v\f", None),
        (4, "One two", "b"),
        (5, "one\tTWO ", "b"),
        (6, "One  two", None),
        (7, "One\u00a0two", "B"),
        (8, "Émile \U0001f600 İ \x00 ß\x1c<|endoftext|>", "\U0001f600"),
        (9, "émile \U0001f600 İ \x00 ß\x1c<|endoftext|>", "\uffff"),
        (10, generate_text("long", 60_000), "a"),
        (11, generate_text("long", 60_000) + " tail", "a"),
        (12, "x" * 20_000, "b"),
        (13, generate_text("repeated", 30), "b"),
        (13, generate_text("repeated", 30), "b"),
        (13, generate_text("same id", 30), "b"),
        (None, generate_text("repeated", 30), "a"),
        (None, generate_text("no id", 30), None),
        (None, None, None),
        (-(2**63), generate_text("extreme", 9), "a"),
        (2**63 - 1, generate_text("extreme", 9), "a"),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
        "map('a', 1) AS `dotted.map`",
    )


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids):
    return min((value for value in ids if value is not None), default=None)
