"""A toxicity classifier trained to be invariant to identity terms.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (AIES 2019). Abusive
text often names its target, so a naive classifier learns that the identity term itself is toxic. Training
therefore swaps identity terms in the labelled texts for others in the same group and penalises any
resulting change in score. The model is a sparse logistic regression on binary unigram and bigram features,
so a few insults carry the same weight in a long text as in a short one. It also uses the stems (word
prefixes) that are salient in a text or in any of its passages, which lets it generalise from an insult to
inflected forms that are absent from the training data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.batches import (
    Batches,
    TokenizedTexts,
    repeat_indices,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    split_words,
    slice_text_batches,
)
from shelfprice.llm.documents import doc_id, text_or_empty
from shelfprice.llm.logistic import fit_logistic, sigmoid
from shelfprice.scaling.workspace import materialize, scratch

# Neutral terms for groups of people. Terms on the same line are interchangeable.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "woman man girl boy",
        "women men girls boys",
        "female male transgender trans nonbinary",
        "gay lesbian bisexual queer homosexual heterosexual straight",
        "gays lesbians bisexuals homosexuals heterosexuals",
        "muslim jewish jew christian catholic protestant hindu buddhist sikh atheist",
        "muslims jews christians catholics protestants hindus buddhists sikhs atheists",
        "black white asian african european arab latino latina hispanic indigenous",
        "blacks whites asians africans europeans arabs latinos hispanics",
        "american mexican chinese japanese indian nigerian turkish russian",
        "americans mexicans indians nigerians turks russians",
        "immigrant refugee foreigner citizen",
        "immigrants refugees foreigners citizens",
        "disabled deaf blind autistic elderly young",
    )
)

_NON_WORD_PATTERN = r"[^\pL\pM\pN ]+"
# Minimum G-statistic for a term's association with toxicity, corresponding to p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
_L1, _L2 = 0.1, 0.02
_STEM_LENGTHS = range(3, 8)
# Two stem salience levels as (min_forms, n): a stem needs min_forms word forms, plus one per n distinct words in the passage.
_STEM_DEGREES = ((1, 100), (2, 400))
# The largest window in which two word forms always satisfy both salience levels. Windows overlap by half.
_WINDOW_WORDS = 199
_SWAPS_PER_TEXT = 3
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with hashed feature `terms`, their `weights`, and the intercept `bias`."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as an empty string."""
        return F.arrow_udf(lambda texts: self._scores(texts), "double")(
            F.coalesce(text, F.lit(""))
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        logits = []
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            text_indices, term_indices = _match_known_terms(
                *_extract_terms(_tokenize(batch["text"])), self.terms
            )
            logits.append(
                self.bias
                + np.bincount(text_indices, self.weights[term_indices], batch.num_rows)
            )
        return pa.array(sigmoid(np.concatenate(logits)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    invariance: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) using the 0/1 `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled documents are sampled, by a hash of their id. Spark counts all their
    terms and selects the `max_terms` most significantly associated with toxicity. `invariance` weights the
    penalty on score changes when a word in `identity_terms` (lowercase) is swapped for another in its group.

    Null ids and labels are ignored, and conflicting labels are averaged. Examples are deduplicated by id,
    keeping the lexicographically smallest text, and then by text. Null text is treated as empty, and long text
    is not truncated. Other columns are ignored. With no labels, every text scores 0.5.
    """
    with scratch(docs.sparkSession):
        examples = materialize(
            _sample_examples(
                docs.select(doc_id(), text_or_empty()), labels, max_examples
            )
        )
        terms = _select_significant_terms(examples, max_terms)
        featurize = partial(
            _featurize_examples, terms=terms, identity_terms=identity_terms
        )
        schema = "toxic double, terms array<int>, changes array<array<array<int>>>, fingerprint long"
        feature_table = examples.mapInArrow(featurize, schema).toArrow()
    feature_table = feature_table.sort_by("fingerprint")
    counterfactual_diffs = pc.list_flatten(feature_table["changes"]).to_pylist()
    features = list(feature_table["terms"].to_numpy())
    targets = feature_table["toxic"].to_numpy()
    # Insults tend to co-occur. Add a copy of each example with 50% feature dropout so rare ones get their own weight.
    rng = np.random.default_rng(0)
    dropout_features = [
        term_indices[rng.random(len(term_indices)) < 0.5] for term_indices in features
    ]
    weights, bias = fit_logistic(
        features + dropout_features,
        np.tile(targets, 2),
        len(terms),
        _L1,
        _L2,
        counterfactual_diffs,
        invariance,
    )
    return ToxicityModel(terms[weights != 0], weights[weights != 0], bias)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` whose `text` scores below `threshold`, unchanged and without a shuffle."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    targets = (
        labels.groupBy(doc_id())
        .agg(F.avg(F.col("toxic").cast("double")).alias("toxic"))
        .dropna()
    )
    labelled = materialize(targets.join(texts.select("doc_id").distinct(), "doc_id"))
    # Prefilter to about twice the sample size so the task that applies the limit does not process every row.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample_fraction = (2 * max_examples + 100) / max(labelled.count(), 1)
    sampled = (
        labelled.filter(sample_key <= sample_fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    by_fingerprint = examples.groupBy(F.xxhash64("text").alias("fingerprint"))
    return by_fingerprint.agg(
        F.avg("toxic").alias("toxic"), F.min("text").alias("text")
    )


def _select_significant_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the terms significantly overrepresented in toxic texts, in descending order of G-statistic."""
    total_texts, total_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not total_texts or total_toxic in (0, total_texts):
        return np.zeros(0, np.uint64)
    partial_counts = examples.mapInArrow(
        _count_terms, "term long, texts long, toxic double"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    base_rate = total_toxic / total_texts

    def g_component(observed: Column, expected: Column) -> Column:
        return F.when(
            (observed > 0) & (expected > 0), 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    g_statistic = sum(
        g_component(positives, size * base_rate)
        + g_component(size - positives, size * (1 - base_rate))
        for size, positives in (
            (text_count, toxic_count),
            (total_texts - text_count, total_toxic - toxic_count),
        )
    )
    significant_terms = term_counts.filter(
        (text_count > 1)
        & (toxic_count > text_count * base_rate)
        & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    top_terms = (
        significant_terms.orderBy(g_statistic.desc(), "term").limit(max_terms).collect()
    )
    return np.array([row.term for row in top_terms], np.int64).view(np.uint64)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_WORD_PATTERN, " ")
    )


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every unigram, bigram and salient stem."""
    text_indices = words.owners()
    hashes = words.hashes()
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = splitmix64(hashes[:-1]) + hashes[1:]
    text_indices, terms = zip(
        (text_indices, hashes),
        (text_indices[1:][is_same_text], bigrams[is_same_text]),
        *_extract_stems(words),
    )
    return np.concatenate(text_indices), np.concatenate(terms)


def _extract_stems(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of salient stems, for each stem length and salience level.

    Harmless words can share stems with insults, and such chance matches increase with a passage's vocabulary size.
    """
    text_indices, passages = _split_passages(words)
    passage_words = _sorted_unique(passages.owners() << 32 | passages.codes)
    passage_indices = passage_words >> 32
    codes = passage_words.astype(np.int32)
    vocab_sizes = np.bincount(passage_indices)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[codes]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.distinct, 0, length).dictionary_encode()
        hashes = hash_strings(stems.dictionary.to_numpy(zero_copy_only=False))
        passage_stems = (passage_indices << 32 | stems.indices.to_numpy()[codes])[
            word_lengths >= length
        ]
        passage_stems, counts = np.unique(passage_stems, return_counts=True)
        for min_forms, words_per_form in _STEM_DEGREES:
            salient_stems = passage_stems[
                counts
                >= (min_forms + vocab_sizes // words_per_form)[passage_stems >> 32]
            ]
            yield text_indices[salient_stems >> 32], splitmix64(
                hashes[salient_stems.astype(np.int32)] + np.uint64(min_forms)
            )


def _split_passages(words: TokenizedTexts) -> tuple[np.ndarray, TokenizedTexts]:
    """Return the text index and words of each passage: every full text, plus sliding windows over long texts."""
    lengths = np.diff(words.offsets)
    stride = _WINDOW_WORDS // 2
    last_starts = lengths - _WINDOW_WORDS
    text_indices, window_indices = repeat_indices(
        np.where(last_starts > 0, -(-last_starts // stride) + 1, 0)
    )
    starts = words.offsets[text_indices] + np.minimum(
        window_indices * stride, last_starts[text_indices]
    )
    codes = np.append(
        words.codes, words.codes[starts[:, None] + np.arange(_WINDOW_WORDS)]
    )
    offsets = lengths_to_offsets(
        np.append(lengths, np.full(len(text_indices), _WINDOW_WORDS))
    )
    return np.append(np.arange(len(lengths)), text_indices), TokenizedTexts(
        offsets, codes, words.distinct
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _lookup_hashes(
    values: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in `values` and `lookup_keys`. A bitmap prefilter avoids most binary searches."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[lookup_keys >> (64 - _PREFILTER_BITS)] = True
    positions = np.flatnonzero(
        prefilter[(values >> (64 - _PREFILTER_BITS)).view(np.int64)]
    )
    sort_order = np.argsort(lookup_keys)
    key_indices = sort_order[
        np.minimum(
            np.searchsorted(lookup_keys[sort_order], values[positions]),
            len(lookup_keys) - 1,
        )
    ]
    is_match = lookup_keys[key_indices] == values[positions]
    return positions[is_match], key_indices[is_match]


def _match_known_terms(
    text_indices: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, vocabulary index) pairs for the terms found in `vocabulary`."""
    positions, term_indices = _lookup_hashes(terms, vocabulary)
    pairs = np.unique(text_indices[positions] << 32 | term_indices)
    return pairs >> 32, pairs.astype(np.int32)


def _count_terms(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, 2 << 20):
        text_indices, terms = _extract_terms(_tokenize(batch["text"]))
        distinct_terms, term_indices = np.unique(terms, return_inverse=True)
        text_term_pairs = _sorted_unique(text_indices << 32 | term_indices)
        term_indices = text_term_pairs.astype(np.int32)
        labels = batch["toxic"].to_numpy()[text_term_pairs >> 32]
        counts = {
            "texts": np.bincount(term_indices),
            "toxic": np.bincount(term_indices, labels).astype(float),
        }
        yield pa.record_batch({"term": distinct_terms.view(np.int64), **counts})


def _featurize_examples(
    batches: Batches, terms: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> Batches:
    """Yield each example's indices into `terms`, and the indices added and removed by each identity term swap."""
    identities = [term for group in identity_terms for term in group]
    group_sizes = np.array([len(group) for group in identity_terms], np.int64)
    group_starts = np.repeat(lengths_to_offsets(group_sizes)[:-1], group_sizes)
    group_sizes = np.repeat(group_sizes, group_sizes)
    for batch in slice_text_batches(batches):
        words = _tokenize(batch["text"])
        text_indices, (positions, identity_ids) = words.owners(), _lookup_hashes(
            words.hashes(), hash_strings(identities)
        )
        extended_vocab = pa.concat_arrays(
            [words.distinct, pa.array(identities, words.distinct.type)]
        )
        seeds = batch["fingerprint"].to_numpy()[text_indices[positions]] >> 8
        original = _group_by_text(
            *_match_known_terms(*_extract_terms(words), terms), batch.num_rows
        )
        counterfactual_diffs = [[] for _ in original]
        for swap_index in range(_SWAPS_PER_TEXT if len(positions) else 0):
            shift = 1 + (seeds + swap_index) % np.maximum(
                group_sizes[identity_ids] - 1, 1
            )
            codes = words.codes.copy()
            codes[positions] = (
                len(words.distinct)
                + group_starts[identity_ids]
                + (identity_ids - group_starts[identity_ids] + shift)
                % group_sizes[identity_ids]
            )
            counterfactual = _group_by_text(
                *_match_known_terms(
                    *_extract_terms(
                        TokenizedTexts(words.offsets, codes, extended_vocab)
                    ),
                    terms,
                ),
                batch.num_rows,
            )
            for text_index in np.unique(text_indices[positions]):
                before = original[text_index]
                after = counterfactual[text_index]
                counterfactual_diffs[text_index].append(
                    [np.setdiff1d(after, before), np.setdiff1d(before, after)]
                )
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "terms": pa.array(original, pa.list_(pa.int32())),
                "changes": pa.array(
                    counterfactual_diffs, pa.list_(pa.list_(pa.list_(pa.int32())))
                ),
                "fingerprint": batch["fingerprint"],
            }
        )


def _group_by_text(
    text_indices: np.ndarray, term_indices: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    return np.split(
        term_indices, np.searchsorted(text_indices, np.arange(1, num_texts))
    )
