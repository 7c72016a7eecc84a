"""Executor-side steps of the Jaccard join: MinHash signatures, candidate pruning and verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from adyield.llm.arrays import (
    isin_sorted,
    from_bytes,
    offsets_to_row_indices,
    run_offsets,
    to_struct_array,
    to_bytes,
)
from adyield.llm.tasks import text_slices
from adyield.llm.words import min_hashes, shingle, split_words

HASHES = 160
HASHES_PER_STEP = 32

# Upper bound on the probability that a pair exactly at the threshold matches in no band.
_BAND_MISS_PROBABILITY = 5e-6
_PAIR_BATCH_SIZE = 2**13
_COLUMN_BATCH_SIZE = 512
TILE_KEYS = ["low_block", "high_block"]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, pruning tolerance and maximum number of texts per block.

    Text is case-folded and split on whitespace. If ``symbols`` is false, punctuation is ignored.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    symbols: bool = True
    tolerance: float = 1e-7
    block_texts: int = 1024

    def __post_init__(self):
        if not 0.1 <= self.threshold <= 1:
            raise ValueError("the threshold must lie between 0.1 and 1")

    @property
    def band_size(self) -> int:
        """The largest band size that meets the miss probability bound at the threshold."""
        sizes = range(1, HASHES + 1)
        return max(
            n
            for n in sizes
            if (1 - self.threshold**n) ** (HASHES // n) <= _BAND_MISS_PROBABILITY
        )

    def fewest_matches(self, num_hashes: int) -> int:
        """Return how many of ``num_hashes`` MinHash values must match to keep a candidate pair.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above the threshold t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        trials, p = num_hashes + 1, self.threshold
        posteriors = accumulate(
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(num_hashes)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)


def _shingle_sets(
    texts: pa.Array, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets.

    A text shorter than one shingle gets a single hash of its words, or of its bytes if it has none.
    """
    words = split_words(texts, settings.symbols)
    shingles, offsets = shingle(words, settings.shingle_words)
    short_rows = np.flatnonzero(np.diff(offsets) == 0)
    fallback_inputs = [
        words.hashes[words.offsets[row] : words.offsets[row + 1]].tobytes()
        or texts[row].as_py()
        for row in short_rows.tolist()
    ]
    fallback_shingles = np.array(
        [xxhash.xxh3_64_intdigest(data) for data in fallback_inputs], np.uint64
    )
    offset_shifts = np.searchsorted(short_rows, np.arange(len(offsets)))
    return (
        np.insert(shingles, offsets[short_rows], fallback_shingles),
        offsets + offset_shifts,
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return from_bytes(data.ravel(), data.shape[1] * np.arange(len(data) + 1))


def _binary_to_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return to_bytes(rows.combine_chunks())[0].view(dtype).reshape(len(rows), -1)


def compute_signatures(texts: pa.Array, settings: JoinSettings) -> pa.Array:
    """Compute each text's shingle count (``shingles``) and MinHash ``signature``."""
    shingles, offsets = _shingle_sets(texts, settings)
    minima = min_hashes(shingles, offsets, HASHES)
    # Keep 16 bits of each MinHash value. Collisions can only delay the pruning of a candidate.
    signatures = ((minima * np.uint32(0x9E3779B1)) >> 16).astype(np.uint16)
    return to_struct_array(
        shingles=np.diff(offsets), signature=_matrix_to_binary(signatures.T)
    )


def find_candidate_pairs(
    signatures: np.ndarray, low_count: int, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs that pass pruning between the first ``low_count`` rows and the rest.

    If ``low_count`` covers all rows, the rows are paired with each other.
    """
    band_size = settings.band_size
    high_start = low_count % len(signatures)
    shares_band = np.zeros((low_count, len(signatures) - high_start), bool)
    for start in range(0, HASHES - band_size + 1, band_size):
        band = _matrix_to_binary(signatures[:, start : start + band_size])
        codes = band.dictionary_encode().indices.to_numpy()
        shares_band |= codes[:low_count, None] == codes[high_start:]
    left_idx, right_idx = np.nonzero(
        shares_band if high_start else np.triu(shares_band, 1)
    )
    right_idx += high_start

    steps = [
        (
            signatures[:, end - HASHES_PER_STEP : end].copy(),
            settings.fewest_matches(end),
        )
        for end in range(HASHES_PER_STEP, HASHES + 1, HASHES_PER_STEP)
    ]
    is_candidate = np.zeros(len(left_idx), bool)
    for batch_start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
        pairs = np.arange(
            batch_start, min(batch_start + _PAIR_BATCH_SIZE, len(left_idx))
        )
        matches = np.zeros(len(pairs), np.uint8)
        for values, min_matches in steps:
            is_match = values.take(left_idx[pairs], axis=0) == values.take(
                right_idx[pairs], axis=0
            )
            matches += np.bitwise_count(np.packbits(is_match).view(np.uint32))
            has_enough_matches = matches >= min_matches
            pairs = pairs[has_enough_matches]
            matches = matches[has_enough_matches]
        is_candidate[pairs] = True
    return left_idx[is_candidate], right_idx[is_candidate]


def prune_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return the nodes that still have a candidate after pruning.

    ``seat`` is a node's index in the result, and ``partners`` is a bitmap of its candidates with
    a higher index.
    """
    tile = tile.sort_by("block")
    low_count, high_count = (
        int(np.sum(tile["block"].to_numpy() == tile[key].to_numpy()))
        for key in TILE_KEYS
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    if low_count and high_count:
        adjacency[
            find_candidate_pairs(
                _binary_to_matrix(tile["signature"], np.uint16), low_count, settings
            )
        ] = True
    candidate_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    bitmaps = np.packbits(
        adjacency[candidate_rows].take(candidate_rows, axis=1), axis=1
    )
    return (
        tile.select([*TILE_KEYS, "node", "key", "copies"])
        .take(candidate_rows)
        .append_column("seat", pa.array(np.arange(len(candidate_rows))))
        .append_column("partners", _matrix_to_binary(bitmaps))
    )


def _count_shingle_overlaps(
    texts: pa.Array, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count of each text and the pairwise intersection sizes."""
    shingles, text_indices = [], []
    for rows in text_slices(texts):
        values, offsets = _shingle_sets(texts[rows], settings)
        shingles.append(values)
        text_indices.append(rows.start + offsets_to_row_indices(offsets))
    # Codes are assigned in order of first occurrence, so adjacent columns involve the same few texts.
    codes = pa.array(np.concatenate(shingles)).dictionary_encode().indices.to_numpy()
    postings = np.sort(codes.astype(np.int64) << 32 | np.concatenate(text_indices))
    postings = postings[run_offsets(postings)[:-1]]
    text_indices = postings & 0xFFFFFFFF
    sizes = np.bincount(text_indices)

    doc_freqs = np.diff(run_offsets(postings >> 32))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlaps = np.zeros((len(texts), len(texts)), np.int32)
    cursor = 0
    for batch_start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        batch_freqs = doc_freqs[batch_start : batch_start + _COLUMN_BATCH_SIZE]
        columns = np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        rows, local_rows = np.unique(
            text_indices[cursor : cursor + len(columns)], return_inverse=True
        )
        incidence = np.zeros((len(rows), len(batch_freqs)), np.float32)
        incidence[local_rows, columns] = 1
        overlaps[np.ix_(rows, rows)] += (incidence @ incidence.T).astype(np.int32)
        cursor += len(columns)
    return sizes, overlaps


def _find_component_roots(
    num_nodes: int, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given the edges."""
    roots = np.arange(num_nodes)
    while len(left_idx):
        np.minimum.at(
            roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left_idx] != roots[right_idx]
        left_idx = roots[left_idx[is_unmerged]]
        right_idx = roots[right_idx[is_unmerged]]
    return roots


def verify_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity.

    Returns each linked ``node``, its number of ``links`` to documents and its component ``root``.
    """
    tile = tile.sort_by("seat")
    adjacency = np.unpackbits(_binary_to_matrix(tile["partners"], np.uint8), axis=1)
    left_idx, right_idx = np.nonzero(adjacency.view(bool))
    sizes, overlaps = _count_shingle_overlaps(tile["text"].combine_chunks(), settings)
    pair_overlaps = overlaps[left_idx, right_idx]
    is_similar = (
        pair_overlaps / (sizes[left_idx] + sizes[right_idx] - pair_overlaps)
        >= settings.threshold
    )
    left_idx = left_idx[is_similar]
    right_idx = right_idx[is_similar]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left_idx, copies[right_idx])
    np.add.at(link_counts, right_idx, copies[left_idx])
    roots = nodes[_find_component_roots(len(tile), left_idx, right_idx)]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _distinct_shingles(texts: pa.Array, settings: JoinSettings) -> Iterator[np.ndarray]:
    for rows in text_slices(texts):
        shingles, offsets = _shingle_sets(texts[rows], settings)
        yield from map(np.unique, np.split(shingles, offsets[1:-1]))


def majority_shingles(texts: pa.Array, settings: JoinSettings) -> bytes:
    """Return the sorted shingles that occur in more than half of the texts."""
    all_shingles = np.concatenate(list(_distinct_shingles(texts, settings)))
    shingles, doc_freqs = np.unique(all_shingles, return_counts=True)
    return shingles[2 * doc_freqs > len(texts)].tobytes()


def is_near_centroid(
    texts: pa.Array, centroids: pa.Array, settings: JoinSettings
) -> pa.Array:
    """Check whether each text is close enough to its centroid to match every other such text.

    Two texts that lack m and m' of the centroid's c shingles, and have e and e' extra ones, have a
    similarity of at least (c - m - m') / (c + e + e'). Each text is allowed half of the slack.
    """
    threshold, is_near = settings.threshold, []
    for shingles, centroid_bytes in zip(_distinct_shingles(texts, settings), centroids):
        centroid = np.frombuffer(centroid_bytes.as_py(), np.uint64)
        overlap = int(isin_sorted(shingles, centroid).sum())
        slack_used = len(centroid) - overlap + threshold * (len(shingles) - overlap)
        is_near.append(2 * slack_used < (1 - threshold) * len(centroid))
    return pa.array(is_near, pa.bool_())
