"""Encode texts as token ids on executors, using a `tokenizers` vocabulary file."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfprice.llm.batches import lengths_to_offsets, split_words

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = [".", ",", ";", ":", "!", "?"]
_PROBE_TEXT = " It's\ta  probe,\r\n12 3\vof\fwhite space. Marks: one; two! three? "


class Encoder:
    """A tokenizer that can be broadcast. Only the driver needs access to the tokenizer file.

    If the tokenizer uses an end-of-word suffix and discards whitespace, a text's token ids are the
    concatenated ids of its words and trailing punctuation. Each worker then encodes a word once and
    stores the result in a bounded cache, which is many times faster.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = None
        self._ends_word = np.zeros(0, bool)
        self._goes_by_words = False
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids. Texts must be non-null. No special tokens are added."""
        if self._tokenizer is None:
            self._load()
        if self._goes_by_words:
            return self._by_words(texts)
        ids = [self._ids(text) for text in texts.to_pylist()]
        return lengths_to_offsets([len(text_ids) for text_ids in ids]), np.concatenate(
            ids
        )

    def _load(self) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            vocabulary = tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._goes_by_words = np.array_equal(
                self._ids(_PROBE_TEXT), self._by_words(pa.array([_PROBE_TEXT]))[1]
            )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        distinct_words = words.distinct.cast(pa.string())
        punct_indices = pc.index_in(
            pc.utf8_slice_codeunits(distinct_words, -1), pa.array(_TRAILING_PUNCTUATION)
        )
        has_trailing_punct = pc.and_(
            punct_indices.is_valid(),
            pc.ascii_is_alpha(pc.utf8_slice_codeunits(distinct_words, -2, -1)),
        )
        base_words = pc.if_else(
            has_trailing_punct,
            pc.utf8_slice_codeunits(distinct_words, 0, -1),
            distinct_words,
        ).dictionary_encode()
        encoded_bases = self._spell(
            base_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(base_words.indices)
        encoded_punct = pc.if_else(
            has_trailing_punct,
            self._spell(_TRAILING_PUNCTUATION).take(punct_indices),
            b"",
        )
        encoded_words = pc.binary_join_element_wise(
            encoded_bases, encoded_punct, b""
        ).take(words.codes)
        token_offsets = (
            lengths_to_offsets(pc.binary_length(encoded_words).to_numpy())
            // TOKEN_DTYPE.itemsize
        )
        return token_offsets[words.offsets], np.frombuffer(
            encoded_words.buffers()[2] or b"", TOKEN_DTYPE, token_offsets[-1]
        )

    def _spell(self, words: list[str]) -> pa.Array:
        """Return each word's token ids as bytes, using the cache where possible."""
        encodings = list(map(self._known.get, words))
        cache_misses = [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]
        cache_misses.sort(key=lambda index: words[index].isalpha())
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            batch_words = [words[index] for index in batch_indices]
            cache_has_capacity = len(self._known) < _MAX_CACHED_WORDS
            for index, word, encoding in zip(
                batch_indices, batch_words, self._spell_anew(batch_words)
            ):
                encodings[index] = encoding
                if cache_has_capacity and len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = encoding
        return pa.array(encodings, pa.binary())

    def _spell_anew(self, words: list[str]) -> list[bytes]:
        """Encode words in one call if all are alphabetic with exactly one end-of-word token to split on, else individually."""
        if all(map(str.isalpha, words)):
            ids = self._ids(" ".join(words))
            stops = (
                (np.flatnonzero(self._ends_word[ids]) + 1) * TOKEN_DTYPE.itemsize
            ).tolist()
            if len(stops) == len(words):
                id_bytes = ids.tobytes()
                return [id_bytes[start:stop] for start, stop in zip([0, *stops], stops)]
        return [self._ids(word).tobytes() for word in words]
