"""Shared tokenizer utilities: file lookup and per-word result caching."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adyield.llm.arrays import sliding_uint64, from_bytes, hash_spans, to_bytes

# Maps each word to its values (e.g. token IDs), serialized as an int32 array.
Compute = Callable[[list[bytes]], Iterable[bytes]]

# These limits cap a cache at 80 MiB, held in a few arrays that are each freed as a whole.
_SLOT_BITS = 22
_MAX_CACHE_ENTRIES = 2**21
_WORD_BYTES, _VALUE_BYTES = 16 * 2**20, 32 * 2**20

# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Uppercase and lowercase letters can compose differently with a following combining mark.
_FIRST_COMBINING_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class _ByteBuffer:
    """Fixed-capacity buffer of contiguous byte strings. Entry 0 is the empty string."""

    def __init__(self, size: int):
        self._data = np.empty(size, np.uint8)
        self._offsets = np.zeros(_MAX_CACHE_ENTRIES + 1, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return from_bytes(self._data, self._offsets[: self.count + 1]).take(indices)

    def append(self, strings: pa.Array) -> bool:
        """Append ``strings`` if they fit, and return whether they were appended."""
        (data, offsets), used_bytes = to_bytes(strings), int(self._offsets[self.count])
        if (
            used_bytes + len(data) > len(self._data)
            or self.count + len(strings) > _MAX_CACHE_ENTRIES
        ):
            return False
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(strings)
        return True


class _WordHashTable:
    """Hash table of words to values. On a collision, the slot points to the latest entry."""

    def __init__(self):
        self.slots = np.zeros(2**_SLOT_BITS, np.int32)
        self.words = _ByteBuffer(_WORD_BYTES)
        self.values = _ByteBuffer(_VALUE_BYTES)


class WordCache:
    """Memory-bounded cache of per-word tokenizer output.

    A word starts at any of the ``separators`` that precedes a visible character, or at any
    ``punctuation`` byte that follows an ASCII letter. The tokenizer's output for such words must
    not depend on context. ``prefix_table`` is a byte translation table for variants that the
    tokenizer treats as equivalent, such as letter case; it is applied to each separator and the
    character after it.
    """

    def __init__(
        self,
        separators: bytes,
        punctuation: bytes = b"",
        prefix_table: bytes | None = None,
    ):
        self._separators = separators
        self._stops = punctuation
        self._openings = prefix_table and np.frombuffer(prefix_table, np.uint8)
        self._table: _WordHashTable | None = None

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in self._separators:
            matches = np.flatnonzero(data[:-1] == separator)
            is_boundary[matches] = _VISIBLE[data[matches + 1]]
        # Ignore a trailing separator: the byte after it belongs to the next text.
        is_boundary[offsets - 1] = False
        if self._openings is not None:
            data = data.copy()
            matches = np.flatnonzero(is_boundary[:-3])
            for positions in (
                matches,
                matches[data[matches + 2] < _FIRST_COMBINING_BYTE] + 1,
            ):
                data[positions] = self._openings[data[positions]]
        for punctuation_byte in self._stops:
            matches = np.flatnonzero(data[1:] == punctuation_byte)
            is_boundary[matches + 1] = _LETTER[data[matches]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def _values_of(self, words: pa.Array, compute: Compute) -> pa.Array:
        table = self._table = self._table or _WordHashTable()
        data, offsets = to_bytes(words)
        slots = hash_spans(sliding_uint64(data), offsets[:-1], np.diff(offsets)) >> (
            64 - _SLOT_BITS
        )
        entries = table.slots[slots]
        is_miss = pc.not_equal(table.words.take(entries), words)
        misses = words.filter(is_miss)
        computed = pa.array(
            list(compute(misses.to_numpy(zero_copy_only=False).tolist())), pa.binary()
        )
        if table.words.append(misses) and table.values.append(computed):
            new_entries = np.arange(table.words.count - len(misses), table.words.count)
            table.slots[slots[is_miss.to_numpy(zero_copy_only=False)]] = new_entries
        else:
            self._table = None
        return pc.replace_with_mask(table.values.take(entries), is_miss, computed)

    def apply(self, texts: pa.Array, compute: Compute) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all words and each text's start offset into them."""
        words, word_offsets = self._split(texts)
        encoded = words.dictionary_encode()
        data, offsets = to_bytes(
            self._values_of(encoded.dictionary, compute).take(encoded.indices)
        )
        return data.view(np.int32), offsets[word_offsets] // 4
