"""Tests that rule-based PII spans match reference regexes and weak supervision finds more. All PII is synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.llm import queries
from shelfprice.llm.pii import RULE_BASED_KINDS, estimate_accuracies, detect_pii
from shelfprice.llm.pii_labelers import find_rule_based_spans
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents
from tests.support.frames import assert_same_rows, read_table_rows


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(digits[-1::-2]) + sum(doubled[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def redact_texts(spark, texts):
    docs = spark.createDataFrame(
        [(doc_id, text, "a") for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    return [row.redacted for row in sorted(detect_pii(docs).collect())]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.-_+ (a07é", "b.c", "@d.e", "1.2", "256", "4111 1111", "+1 555"]
        )
    ).map("".join)
)
def test_rule_based_spans_match_reference_regexes(text):
    assert [
        span for kind in RULE_BASED_KINDS for span in find_rule_based_spans(kind, text)
    ] == reference_pii_spans(text)


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_redacts_pii_without_false_positives(spark):
    expected_redactions = {
        "\U0001f600 a.b@mail.example.com, 10.0.0.255": "\U0001f600 [EMAIL], [IP]",
        "Pay 4111-1111-1111-1111 or ring +1 (555) 010-0199.": "Pay [CARD] or ring [PHONE].",
        "Overlap +1.20.30.40.5678@example.com here": "Overlap [EMAIL] here",
        "Ask Dr. Okonkwo or see Maria Schmidt today": "Ask Dr. [NAME] or see [NAME] today",
        "Yesterday John Smith left": "Yesterday [NAME] left",
        "Please call (555) 010-0123 now": "Please call [LOCAL_PHONE] now",
        "my ssn is 078-05-1120": "my ssn is [NATIONAL_ID]",
        "She was born 03/04/1975.": "She was born [BIRTH_DATE].",
        "He lives at 12 Imaginary Road.": "He lives at [ADDRESS].",
        "write to jo [at] example [dot] com": "write to [SPELLED_EMAIL]",
        "IBAN DE89 3704 0044 0532 0130 00.": "IBAN [IBAN].",
        f'token = "{"9f3c" * 10}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "A trip to New York and Green Hills on 2020-01-31",
        f"fixed in commit {'5be1' * 10}",
        "order 48151623 shipped from 10.0.0.256 to card 4111 1111 1111 1112",
        "a form shows 000-00-0000",
    ]
    assert redact_texts(spark, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_classifier_detects_pii_when_all_labelers_abstain(spark):
    unlabeled_text = "a report by witness Zuri Adeyemi states"
    names = [
        f"{first_name} {last_name}"
        for first_name in ("Anna", "Luis", "Paul")
        for last_name in ("Weber", "Smith", "Petit")
    ]
    assert redact_texts(spark, [unlabeled_text]) == [unlabeled_text]
    redacted = redact_texts(
        spark,
        [
            unlabeled_text,
            *(unlabeled_text.replace("Zuri Adeyemi", name) for name in names),
        ],
    )
    assert redacted[0] == "a report by witness [NAME] states"


def test_long_repetitive_input_takes_linear_time(spark):
    prefixes = [fragment * 300_000 for fragment in ("a", "1", "1 ", "a.", "a@", "+1 ")]
    redacted = redact_texts(
        spark,
        [f"{prefix}; x@example.com 1.2.3.4 +1 555 010 0199" for prefix in prefixes],
    )
    assert all(text.endswith("; [EMAIL] [IP] [PHONE]") for text in redacted)


def test_edge_case_rows(odd_docs, no_docs):
    assert_same_rows(
        detect_pii(odd_docs),
        [(doc_id, [], text or "") for doc_id, text, _ in make_edge_case_documents()],
    )
    assert detect_pii(no_docs).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    documents = read_table_rows(sample_dir, "documents")
    assert len(rows_by_id) == len(documents)
    for document in documents:
        spans, row = (
            sorted(reference_pii_spans(document["text"]), key=lambda span: span[1]),
            rows_by_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULE_BASED_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in RULE_BASED_KINDS
        ] == serialized_spans
