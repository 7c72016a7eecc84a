"""Word splitting, shingling and MinHash signatures for a batch of texts.

A word is a case-folded run of letters, digits and combining marks in any script. With
``include_symbols``, it is any run of non-whitespace characters. Words and shingles are represented
as 64-bit hashes.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adyield.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64,
    hash_spans,
    mix64,
    concat_ranges,
    to_bytes,
)


class Words(NamedTuple):
    hashes: np.ndarray
    heads: np.ndarray  # first eight bytes of each word
    starts: np.ndarray  # byte offsets from the start of the batch
    ends: np.ndarray
    offsets: np.ndarray  # index of each text's first word


@lru_cache(maxsize=2**16)
def _fold_char_case(encoded: int, include_symbols: bool) -> int:
    """Lowercase a character packed as little-endian UTF-8. Return 0 for non-word characters."""
    original = encoded.to_bytes(4, "little").decode()[0]
    if original.isspace() or not (
        include_symbols or unicodedata.category(original)[0] in "LMN"
    ):
        return 0
    lower = original.lower().encode()
    return (
        int.from_bytes(lower, "little")
        if len(lower) == len(original.encode())
        else encoded
    )


def _fold_text_case(data: np.ndarray, include_symbols: bool) -> np.ndarray:
    """Lowercase UTF-8 bytes and zero out non-word characters, preserving byte offsets."""
    ascii_table = bytes(
        _fold_char_case(byte, include_symbols) if byte < 0x80 else byte
        for byte in range(256)
    )
    folded = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    distinct, inverse = np.unique(
        sliding_uint64(data)[lead_offsets] & BYTE_MASKS[widths], return_inverse=True
    )
    lower = np.array(
        [_fold_char_case(encoded, include_symbols) for encoded in distinct.tolist()],
        np.int64,
    )[inverse]
    for byte in range(4):
        has_byte = widths > byte
        folded[lead_offsets[has_byte] + byte] = (lower[has_byte] >> 8 * byte) & 0xFF
    return folded


def split_words(texts: pa.Array, include_symbols: bool = False) -> Words:
    data, offsets = to_bytes(texts)
    folded = _fold_text_case(data, include_symbols)
    in_word = np.concatenate([[False], folded != 0, [False]])
    is_start = in_word[1:] > in_word[:-1]
    is_end = in_word[1:] < in_word[:-1]
    is_start[offsets], is_end[offsets] = in_word[offsets + 1], in_word[offsets]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)
    windows = sliding_uint64(folded)
    lengths = ends - starts
    prefixes = windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = hash_spans(windows, starts, lengths)
    return Words(hashes, prefixes, starts, ends, np.searchsorted(starts, offsets))


def shingle(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``size``-word shingle hashes, including duplicates, and each text's start offset."""
    num_windows = max(0, len(words.hashes) - size + 1)
    rolling_hashes = words.hashes[:num_windows].copy()
    for position in range(1, size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += words.hashes[position : position + num_windows]
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return mix64(rolling_hashes[starts]), np.searchsorted(starts, words.offsets)


def min_hashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures of non-empty shingle sets, with one row per hash function."""
    keys = (shingles >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.empty((num_hashes, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(keys)
    for multiplier, row in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), offsets[:-1], out=row
        )
    return signatures
