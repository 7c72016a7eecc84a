"""Wrapper around a ``tokenizers`` tokenizer that caches token IDs per word."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from adyield.llm.vocabulary import WordCache

_WORDS_PER_CALL = 256
# Latin, Greek and Cyrillic. No two of these letters compose under Unicode normalization.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class WordTokenizer:
    """Encodes texts to the library's token IDs. If ``by_word`` is false, texts are cached whole."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _has_added_words(self) -> bool:
        """Whether any added token starts with a letter or whitespace.

        Added tokens are matched before any other tokenization stage.
        """
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return any(
            token.content[0].isalpha() or token.content[0].isspace()
            for token in added_tokens
        )

    def _normalized(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    @cached_property
    def _words(self) -> WordCache:
        if not self._by_word:
            return WordCache(b"")
        prefix_table = bytearray(range(256))
        for character, normalized in zip(f"\n{ascii_uppercase}", f" {ascii_lowercase}"):
            if self._normalized(character) == normalized and not self._has_added_words:
                prefix_table[ord(character)] = ord(normalized)
        return WordCache(b" \n", b".,", bytes(prefix_table))

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from letters and the leading space to their pre-tokenized form.

        Normalization and pre-tokenization take three times as long as the model itself.
        Precomputing them per letter lets words made of these letters go directly to the model.
        """
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or self._has_added_words or not self._by_word:
            return {}

        def pre_tokenize_word(word: str) -> str:
            pieces = pre_tokenizer.pre_tokenize_str(self._normalized(word))
            return pieces[0][0] if len(pieces) == 1 else ""

        prefix = pre_tokenize_word(" x")
        probes = {ord(letter): pre_tokenize_word(f" x{letter}x") for letter in _LETTERS}
        valid_probes = {
            codepoint: word
            for codepoint, word in probes.items()
            if word.startswith(prefix)
        }
        letter_map = {
            codepoint: word[len(prefix) : -1]
            for codepoint, word in valid_probes.items()
        }
        return {**letter_map, ord(" "): prefix[:-1]} if prefix.endswith("x") else {}

    def _through_all_stages(self, words: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = array("i", encoding.ids).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from (
                id_bytes[start:end] for start, end in pairwise(byte_offsets.tolist())
            )

    def _encode_words(self, utf8_words: list[bytes]) -> list[bytes]:
        words = list(map(bytes.decode, utf8_words))
        translation_table = self._spellings
        can_translate = set(map(chr, translation_table)).issuperset
        tokenize = self._tokenizer.model.tokenize
        fast_path_mask = [
            word[0] == " " and word[1:].isalpha() and can_translate(word)
            for word in words
        ]
        fallback_ids = self._through_all_stages(
            [word for word, is_fast in zip(words, fast_path_mask) if not is_fast]
        )
        return [
            (
                array(
                    "i",
                    [token.id for token in tokenize(word.translate(translation_table))],
                ).tobytes()
                if is_fast
                else next(fallback_ids)
            )
            for word, is_fast in zip(words, fast_path_mask)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's start offset into them."""
        return self._words.apply(texts, self._encode_words)
