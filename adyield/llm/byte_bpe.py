"""Byte-level BPE as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. Text is therefore encoded
by recursively encoding each half and joining the results, reusing cached halves where possible.

A token sequence is the encoding of its bytes if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund and van der Merwe 2023). A join therefore only re-encodes a window
around the boundary, doubling it until its outermost tokens are unchanged. At that point every
adjacent pair is known to be valid, so tokens outside the window cannot change.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from itertools import repeat
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Regex
from tokenizers.normalizers import Replace

from adyield.functions.columns import ColumnLike, as_column
from adyield.llm.arrays import (
    bounded_slices,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
    subdivide,
)
from adyield.llm.tasks import make_arrow_udf, map_texts
from adyield.llm.vocabulary import WordCache

# The pre-tokenization pattern published with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Tokens = tuple[bytes, ...]

_NO_MERGE = 2**30 - 1
_SHORT_WINDOW = 64
_MAX_CACHED_WINDOWS = 170_000
_MAX_CACHED_WINDOW_BYTES = 8
_DECODE_FAN_OUT = 64
_DECODE_SLICE = 2**19


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line has a Base64 token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _AssignedCharacters(dict):
    """A ``str.translate`` table that masks characters unassigned in tiktoken's Unicode version.

    The ``regex`` module would otherwise match them as letters or digits. Lookups use the
    ``tokenizers`` library, which shares tiktoken's Unicode tables, and are cached per character.
    """

    _HIDE = Replace(Regex(r"\p{Unassigned}"), "\N{REPLACEMENT CHARACTER}")

    def __missing__(self, code_point: int) -> int:
        return self.setdefault(
            code_point, ord(self._HIDE.normalize_str(chr(code_point)))
        )


class TreeEncoder:
    """Byte-level BPE encoder that runs within a Spark task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._assigned = _AssignedCharacters()
        # Only the published pattern is known never to match across the start of a word.
        self._words = (
            WordCache(b" \n", b".,") if pattern == SPLIT_PATTERN else WordCache(b"")
        )
        self._singles = [bytes([byte]) for byte in range(256)]
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._known: dict[bytes, Tokens] = {}

    def _remember(self, data: bytes, tokens: Tokens) -> Tokens:
        if len(data) <= _MAX_CACHED_WINDOW_BYTES:
            if len(self._known) >= _MAX_CACHED_WINDOWS:
                self._known.clear()
            self._known[data] = tokens
        return tokens

    def merge(self, data: bytes) -> Tokens:
        """Encode a window by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        if len(data) > _SHORT_WINDOW:
            return self._merge_by_heap(data)
        get_rank = self._ranks.get
        parts = [self._singles[byte] for byte in data]
        ranks = [
            *map(get_rank, map(add, parts, parts[1:]), repeat(_NO_MERGE)),
            _NO_MERGE,
        ]
        while (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            del parts[i], ranks[i]
            parts[i] = merged = self._spellings[min_rank]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + merged, _NO_MERGE)
            if i + 1 < len(parts):
                ranks[i] = get_rank(merged + parts[i + 1], _NO_MERGE)
        return tuple(parts)

    def _merge_by_heap(self, data: bytes) -> Tokens:
        get_rank, size = self._ranks.get, len(data)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            boundary = next_start[start]
            if not boundary or next_start[boundary] != end:
                continue
            next_start[start], next_start[boundary], prev_start[end] = end, 0, start
            for low, high in ((prev_start[start], end), (start, next_start[end])):
                if (
                    low >= 0
                    and high <= size
                    and (rank := get_rank(data[low:high])) is not None
                ):
                    heapq.heappush(heap, (rank, low, high))
        return tuple([data[i : next_start[i]] for i in range(size) if next_start[i]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        if not (left and right):
            return left + right
        data, n_left, n_right = left[-1] + right[0], 1, 1
        while True:
            window = self._known.get(data) or self._remember(data, self.merge(data))
            expand_left = n_left < len(left) and window[0] != left[-n_left]
            expand_right = n_right < len(right) and window[-1] != right[n_right - 1]
            if not (expand_left or expand_right):
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left << expand_left
            n_right = n_right << expand_right
            data = b"".join(left[-n_left:] + right[:n_right])

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode each half of ``data`` and join the results."""
        if len(data) < 2:
            return self.merge(data)
        left = data[: len(data) // 2]
        right = data[len(data) // 2 :]
        lookup = self._known.get
        tokens = self.join(
            lookup(left) or self.reduce(left), lookup(right) or self.reduce(right)
        )
        return self._remember(data, tokens)

    def _encode_word(self, word: bytes) -> bytes:
        tokens: list[bytes] = []
        text = word.decode()
        for match in self._pattern.finditer(text.translate(self._assigned)):
            piece = text[match.start() : match.end()].encode()
            tokens += (piece,) if piece in self._ranks else self.reduce(piece)
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_list_array(
            *self._words.apply(texts, lambda words: map(self._encode_word, words))
        )


def _tree_concat(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each row's parts into a single byte string by tree reduction."""
    while (counts := np.diff(offsets)).max() > 1:
        chunk_offsets, rows = subdivide(offsets, _DECODE_FAN_OUT)
        parts = pc.binary_join(to_list_array(parts, chunk_offsets), b"")
        offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return parts.take(pa.array(offsets[:-1], mask=counts == 0)).fill_null(b"")


def _decode(vocab: pa.Array, id_lists: pa.Array) -> pa.Array:
    offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    decoded = []
    for rows in bounded_slices(offsets, _DECODE_SLICE):
        ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
        tokens = vocab.take(np.minimum(ids.view(np.uint32), len(vocab) - 1))
        slice_offsets = offsets[rows.start : rows.stop + 1]
        decoded.append(_tree_concat(tokens, slice_offsets - slice_offsets[0]))
    return pa.concat_arrays(decoded)


class BytePairCodec:
    """Shuffle-free column functions that convert between text and a rank file's token ids."""

    def __init__(
        self, spark: SparkSession, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
    ):
        ranks = read_ranks(ranks_file)
        # Reserve one extra entry as the fallback for unknown ids.
        vocab = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            vocab[rank] = token
        self._encoder = spark.sparkContext.broadcast(TreeEncoder(ranks, pattern))
        self._spellings = spark.sparkContext.broadcast(pa.array(vocab, pa.binary()))

    def encode(self, text: ColumnLike) -> Column:
        """Encode text as token ids, handling each match of the split pattern independently.

        Null or empty text yields an empty array. Special tokens are encoded as ordinary text.
        """
        encoder = self._encoder
        return map_texts(lambda texts: encoder.value.encode(texts), "array<int>", text)

    def decode(self, ids: ColumnLike) -> Column:
        """Decode ``ids`` to bytes (empty for a null array). Unknown or null ids become U+FFFD."""
        vocab = self._spellings
        decode_udf = make_arrow_udf(
            lambda id_lists: _decode(vocab.value, id_lists), "binary"
        )
        return decode_udf(as_column(ids).cast("array<int>"))

    def round_trip(self, text: ColumnLike) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        encoder, vocab = self._encoder, self._spellings

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            return to_struct_array(ids=ids, decoded=_decode(vocab.value, ids))

        return map_texts(encode_and_decode, "ids array<int>, decoded binary", text)
