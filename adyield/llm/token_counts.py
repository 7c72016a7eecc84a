"""Count the tokens (pieces) a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds all vocabulary matches in one pass over a word. The Viterbi
recurrence then keeps only the best score and that path's token count at each position.

This follows the ``tokenizers`` library's unigram model with the Metaspace pre-tokenizer: scores are
summed in double precision, and ties go to the path with the longest final piece. An
out-of-vocabulary character scores ten below the lowest-scoring piece. With byte fallback it counts
as one token per UTF-8 byte; otherwise consecutive unknown characters are fused into one token.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, left, lit, when

from adyield.llm.arrays import counts_to_offsets
from adyield.llm.tasks import map_texts
from adyield.llm.vocabulary import WordCache

WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces that can match text, with their scores."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load pieces and scores from a SentencePiece model file of any model type."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        normal_ids = (i for i in ids if not any(check(i) for check in reserved_checks))
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, ids)))

    @classmethod
    def from_json(cls, path: str | Path) -> UnigramVocabulary:
        """Load the vocabulary of a unigram tokenizer saved by the ``tokenizers`` library."""
        model = json.loads(Path(path).read_bytes())["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{path} holds a {model['type']} model, not a unigram model"
            )
        return cls(dict(model["vocab"]), model.get("byte_fallback", False))


class PieceCounter:
    """Executor-side token counter for a unigram vocabulary."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._words = WordCache(b" ")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score, 1, False))
        automaton.make_automaton()
        return automaton

    def _matches(self, word: str):
        """Return the matches in ``word`` as ``(end, (length, score, n_tokens, fuse_unk))``.

        Matches are ordered by inclusive end index, then by descending length.
        """
        matches = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return matches
        fuse_unk = not self._vocabulary.byte_fallback
        unk_matches = [
            (
                i,
                (
                    1,
                    self._unknown_score,
                    1 if fuse_unk else len(char.encode()),
                    fuse_unk,
                ),
            )
            for i, char in enumerate(word)
            if char not in self._characters
        ]
        return sorted([*matches, *unk_matches], key=lambda match: match[0])

    def count_word(self, word: str) -> int:
        # Indexed by the position of a path's last character; index -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        ends_in_unk = [False] * len(best_scores)
        for end, (length, score, n_tokens, fuse_unk) in self._matches(word):
            prev = end - length
            if (path_score := best_scores[prev] + score) > best_scores[end]:
                best_scores[end], ends_in_unk[end] = path_score, fuse_unk
                counts[end] = counts[prev] + (
                    0 if fuse_unk and ends_in_unk[prev] else n_tokens
                )
        return counts[len(word) - 1]

    def _count_marked(self, text: bytes) -> bytes:
        words = text.decode().replace(" ", WORD_MARK).split(WORD_MARK)[1:]
        return array(
            "i", [self.count_word(WORD_MARK + word) for word in words]
        ).tobytes()

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text. Each text must be empty or start with a space or ``WORD_MARK``."""
        counts, offsets = self._words.apply(
            texts, lambda words: map(self._count_marked, words)
        )
        return pa.array(np.diff(counts_to_offsets(counts)[offsets]))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text`` (0 if null or empty).

    No normalisation is applied, so normalise the text first if the tokenizer would. Preserves all
    rows and does not shuffle.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))
    text = col("text").cast("string")
    skip_prefix = left(text, lit(1)).isin("", " ", WORD_MARK)
    prefixed_text = when(skip_prefix, text).otherwise(concat(lit(" "), text))
    return docs.withColumn(
        "n_tokens",
        map_texts(lambda texts: counter_bc.value.count(texts), "long", prefixed_text),
    )
