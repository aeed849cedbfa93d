"""PII detection using weak supervision, with no hand-labelled training data.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (NeurIPS 2016). Regex,
gazetteer and context labelers vote on every candidate span in the corpus. Expectation-maximisation uses
their agreement to estimate each labeler's accuracy, and from that the probability that a candidate is PII.
These soft labels train a span classifier, which also learns from text features that no labeler uses.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.batches import Batches, hash_strings, slice_text_batches
from shelfprice.llm.documents import doc_id, text_or_empty
from shelfprice.llm.logistic import fit_logistic, sigmoid
from shelfprice.llm.pii_labelers import (
    CANDIDATE_PATTERNS,
    RULE_BASED_PATTERNS,
    LABELERS,
    Candidate,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    build_candidate,
)
from shelfprice.scaling.workspace import materialize, scratch

RULE_BASED_KINDS = tuple(RULE_BASED_PATTERNS)

_KIND_ORDER = {
    kind: index
    for index, kind in enumerate([*RULE_BASED_PATTERNS, *CANDIDATE_PATTERNS])
}
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_NUM_HASH_FEATURES = 1 << 18
_L1, _L2 = 0.02, 0.05
# Soft label for candidates on which every labeler abstains.
_UNSUPPORTED_PRIOR = 0.2
# Prior on labeler accuracy, equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
_EM_STEPS = 200


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the weights of the span classifier trained on their votes."""

    reliabilities: dict[str, float]
    weights: dict[int, float]

    def spans(self, text: Column, threshold: float = 0.65) -> Column:
        """Return the PII spans in `text` as an array of (`kind`, `start`, `end`), sorted by start and then kind.

        Offsets are in code points, with `end` exclusive. Spans of `RULE_BASED_KINDS` are always included and may
        overlap each other. A candidate is included if its probability is at least `threshold` and it overlaps
        no other span.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            spans_per_text = []
            for rule_spans, candidates in _scan(texts):
                spans = rule_spans + [
                    candidate.span
                    for candidate in candidates
                    if self._chance(candidate) >= threshold
                ]
                spans_per_text.append(
                    sorted(spans, key=lambda span: (span.start, _KIND_ORDER[span.kind]))
                )
            return pa.array(spans_per_text, _SPANS_TYPE)

        return F.arrow_udf(
            find_spans, "array<struct<kind string, start int, end int>>"
        )(F.coalesce(text, F.lit("")))

    def _chance(self, candidate: Candidate) -> float:
        features = _wording(candidate) + _vote_features(_votes(candidate))
        return sigmoid(sum(self.weights.get(feature, 0.0) for feature in features))


def fit_pii_span_model(docs: DataFrame, max_examples: int = 20_000) -> SpanModel:
    """Estimate labeler accuracies and train the PII span classifier on the `text` column of `docs`.

    Accuracies are estimated from all candidates, aggregated by vote pattern. The classifier is trained on at most
    `max_examples` distinct candidates, stratified evenly by vote pattern, with each pattern capped at roughly 5%
    of that limit. A corpus with no candidates produces a model that returns only rule-based spans.
    """
    with scratch(docs.sparkSession):
        labeled = docs.select(text_or_empty()).mapInArrow(
            _vote, "votes array<tinyint>, wording array<int>, value long"
        )
        candidates = materialize(labeled.groupBy("votes", "wording", "value").count())
        # Each labeler has three possible votes, which bounds the number of patterns.
        by_pattern = candidates.groupBy("votes")
        pattern_counts = materialize(
            by_pattern.agg(F.sum("count").alias("seen"), F.count("*").alias("distinct"))
        )
        patterns = sorted(pattern_counts.collect())
        # Use a hash to approximate a random rank within each pattern, so no pattern has to fit in one partition.
        rank = (F.xxhash64("wording", "value") / 2.0**64 + 0.5) * F.col("distinct")
        sample = candidates.join(F.broadcast(pattern_counts), "votes").filter(
            rank <= max_examples / max(len(patterns), 20)
        )
        examples = sorted(
            sample.orderBy(rank)
            .limit(max_examples)
            .select("votes", "wording")
            .collect()
        )
    accuracies = estimate_accuracies(
        _to_vote_matrix(patterns), np.array([pattern.seen for pattern in patterns])
    )
    accuracy_by_labeler = {
        labeler.__name__: float(accuracy)
        for labeler, accuracy in zip(LABELERS, accuracies)
    }
    return SpanModel(accuracy_by_labeler, _fit_classifier(examples, accuracies))


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id`, the PII `spans` and the `redacted` text for each input row (`doc_id`, `text`).

    If `model` is not given, one is fitted on `docs`. Null texts are treated as empty, and long texts are scanned
    in full. Null ids and duplicate rows are passed through, other columns are ignored, and empty input returns
    an empty result.
    """
    model = model or fit_pii_span_model(docs)
    with_spans = docs.select(doc_id(), text_or_empty()).withColumn(
        "spans", model.spans(F.col("text"))
    )
    return with_spans.select(
        "doc_id",
        "spans",
        F.arrow_udf(_redact, "string")("text", "spans").alias("redacted"),
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on non-abstaining votes by EM, given vote patterns and their `counts`.

    Assumes a latent binary label with a uniform prior, and independent labeler errors.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        posteriors = _compute_posteriors(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = np.clip(accuracies, 0.5, 0.999)
    return accuracies


def _fit_classifier(examples: list, accuracies: np.ndarray) -> dict[int, float]:
    """Fit a logistic regression to the soft labels and return its non-zero weights.

    Each example is included with and without its vote features, so the text features are learned too. Text features
    that occur in only one example are dropped. There is no intercept, so a candidate with no known features scores 0.5.
    """
    votes = _to_vote_matrix(examples)
    labels = np.where(
        votes.any(axis=1), _compute_posteriors(votes, accuracies), _UNSUPPORTED_PRIOR
    )
    feature_counts = Counter(feature for row in examples for feature in row.wording)
    text_only = [
        [feature for feature in row.wording if feature_counts[feature] > 1]
        for row in examples
    ]
    with_votes = [
        text_features + _vote_features(row.votes)
        for text_features, row in zip(text_only, examples)
    ]
    num_features = _NUM_HASH_FEATURES + 2 * len(LABELERS)
    weights, _ = fit_logistic(
        with_votes + text_only,
        np.tile(labels, 2),
        num_features,
        _L1,
        _L2,
        fit_bias=False,
    )
    return {int(index): float(weights[index]) for index in np.flatnonzero(weights)}


def _compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def _to_vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows], float).reshape(
        len(rows), len(LABELERS)
    )


def _scan(texts: pa.Array) -> Iterator[tuple[list[Span], list[Candidate]]]:
    """Yield each text's rule-based spans and the candidates that overlap neither those nor an earlier candidate."""
    for text, rule_kinds, candidate_kinds in zip(
        texts,
        _prefilter_kinds(texts, RULE_BASED_PATTERNS),
        _prefilter_kinds(texts, CANDIDATE_PATTERNS),
    ):
        text = text.as_py() if rule_kinds or candidate_kinds else ""
        rule_spans = [
            span for kind in rule_kinds for span in find_rule_based_spans(kind, text)
        ]
        covered, candidates = bytearray(len(text)), []
        for span in [
            *rule_spans,
            *(
                span
                for kind in candidate_kinds
                for span in find_candidate_spans(kind, text)
            ),
        ]:
            if span.kind in CANDIDATE_PATTERNS:
                if covered.find(1, span.start, span.end) >= 0:
                    continue
                candidates.append(build_candidate(span, text))
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        yield rule_spans, candidates


def _prefilter_kinds(texts: pa.Array, patterns: dict[str, str]) -> list[list[str]]:
    """Return the kinds each text may contain. Prefiltering in Arrow is much faster than finding spans in Python."""
    kinds = [[] for _ in range(len(texts))]
    for kind, pattern in patterns.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.replace(r"\b", ""))
        ).to_numpy():
            kinds[row].append(kind)
    return kinds


def _votes(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _vote_features(votes: list[int]) -> list[int]:
    return [
        _NUM_HASH_FEATURES + 2 * labeler_index + (vote > 0)
        for labeler_index, vote in enumerate(votes)
        if vote
    ]


def _wording(candidate: Candidate) -> list[int]:
    """Return hashed feature indices for the value's word shape and its context words."""
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d]\w*", "a", candidate.value[:24]))
    feature_names = [
        f"shape {shape}",
        *(f"before {word}" for word in candidate.before[-2:]),
        *(f"after {word}" for word in candidate.after[:1]),
    ]
    return sorted(
        {
            zlib.crc32(f"{candidate.span.kind} {name}".encode()) % _NUM_HASH_FEATURES
            for name in feature_names
        }
    )


def _vote(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, 8 << 20):
        candidates = [
            candidate
            for _, text_candidates in _scan(batch["text"])
            for candidate in text_candidates
        ]
        votes = pa.array(map(_votes, candidates), pa.list_(pa.int8()))
        text_features = pa.array(map(_wording, candidates), pa.list_(pa.int32()))
        value_hashes = hash_strings(candidate.value for candidate in candidates).view(
            np.int64
        )
        yield pa.record_batch(
            {"votes": votes, "wording": text_features, "value": value_hashes}
        )


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Replace each span with a `[KIND]` placeholder, merging overlapping spans."""
    redacted = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        redacted.append("".join([*parts, text[cursor:]]))
    return pa.array(redacted, pa.string())
