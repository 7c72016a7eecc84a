"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
that contains it. Partitioning by size converts a containment threshold into a lower bound on
similarity (Zhu, Nargesian, Pu and Miller 2016). Items are partitioned by shingle count into ranges
[n, 2n), and for each partition a document is sketched in windows of 2n shingles.

If a document contains a fraction t of an item, contiguously or not, then for any one hash function
some window shares the item's MinHash value with probability at least t * n / (n + 2n). This bound
determines the number of hash functions needed, regardless of document length. Each candidate is
then verified against all of the document's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, length, lit, pmod, xxhash64

from adyield.llm import arrays
from adyield.llm.tasks import map_texts, utf8
from adyield.llm.words import min_hashes, shingle, split_words
from adyield.operators.joins import union_all
from adyield.sources.scratch import materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, n_shingles: long, n_shared: long>>"
_ITEM_BYTES = 128


@dataclass(frozen=True)
class SearchSettings:
    """Containment threshold, shingle length, false negative probability and item block size."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-9
    block_bytes: int = 8 * 2**20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def hashes(self) -> int:
        return math.ceil(math.log(self.miss_chance) / math.log(1 - self.threshold / 3))


class _SizePartition:
    """MinHash index of the items whose shingle count is in ``[window_size / 2, window_size)``."""

    def __init__(self, window_size: int, items: np.ndarray, signatures: np.ndarray):
        self._window = window_size
        self._hashes = len(signatures)
        keys = (np.arange(len(signatures))[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order % len(items)].astype(np.int32)
        # Prefilter on the hashes' low bits so almost all lookups skip the binary search.
        self._occupied = np.zeros(2 ** min(24, (128 * len(keys)).bit_length()), bool)
        self._occupied[self._slots(signatures)] = True

    def _slots(self, signatures: np.ndarray) -> np.ndarray:
        return (signatures >> 1) & (len(self._occupied) - 1)

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``document << 32 | item`` pairs where a window shares an item's MinHash value."""
        window_offsets, docs = arrays.subdivide(offsets, self._window)
        signatures = min_hashes(shingles, window_offsets, self._hashes)
        hash_idx, window_idx = np.divmod(
            np.flatnonzero(self._occupied.take(self._slots(signatures))), len(docs)
        )
        keys = hash_idx << 32 | signatures[hash_idx, window_idx]
        starts, stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        items = self._items[arrays.concat_ranges(starts, stops - starts)]
        return np.unique(np.repeat(docs[window_idx], stops - starts) << 32 | items)


class ItemIndex:
    """Search index over one block of benchmark items, queried within a Spark task."""

    def __init__(self, items: pa.Table, settings: SearchSettings):
        self._settings = settings
        shingles, offsets = self._shingle(items["text"].combine_chunks())
        rows = arrays.offsets_to_row_indices(offsets)
        shingles = shingles[np.lexsort((shingles, rows))]
        unique_idx = arrays.run_offsets(rows, shingles)[:-1]
        self._shingles = shingles[unique_idx]
        self._offsets = arrays.run_offsets(rows[unique_idx])
        self._item_ids = items["item_id"].combine_chunks().filter(np.diff(offsets) > 0)
        self._sizes = np.diff(self._offsets)

        signatures = min_hashes(self._shingles, self._offsets, settings.hashes)
        window_sizes = 2 ** np.frexp(self._sizes)[1].astype(np.int64)
        self._partitions = [
            _SizePartition(
                size,
                np.flatnonzero(window_sizes == size),
                signatures[:, window_sizes == size],
            )
            for size in np.unique(window_sizes).tolist()
        ]

    def _shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return shingle(split_words(texts), self._settings.shingle_words)

    def _shared(self, doc_shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        sizes = self._sizes[items]
        item_shingles = self._shingles[
            arrays.concat_ranges(self._offsets[items], sizes)
        ]
        is_shared = arrays.isin_sorted(item_shingles, np.sort(doc_shingles))
        return np.add.reduceat(
            is_shared, arrays.counts_to_offsets(sizes)[:-1], dtype=np.int64
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items that meet the containment threshold for each text."""
        shingles, offsets = self._shingle(texts)
        pairs = [
            partition.candidates(shingles, offsets) for partition in self._partitions
        ]
        docs, items = np.divmod(
            np.sort(np.concatenate([np.empty(0, np.int64), *pairs])), 2**32
        )
        n_shared = np.zeros(len(items), np.int64)
        for start, stop in pairwise(arrays.run_offsets(docs)):
            doc_shingles = shingles[offsets[docs[start]] : offsets[docs[start] + 1]]
            n_shared[start:stop] = self._shared(doc_shingles, items[start:stop])
        is_match = n_shared / self._sizes[items] >= self._settings.threshold
        matches = arrays.to_struct_array(
            item_id=self._item_ids.take(items[is_match]),
            n_shingles=self._sizes[items[is_match]],
            n_shared=n_shared[is_match],
        )
        return arrays.to_list_array(
            matches, np.searchsorted(docs[is_match], np.arange(len(texts) + 1))
        )


def _build_search_column(items: DataFrame, settings: SearchSettings) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        ItemIndex(items.toArrow(), settings)
    )
    return map_texts(lambda texts: index.value.search(texts), _MATCHES_SCHEMA, "text")


def _iter_search_columns(
    benchmark: DataFrame, settings: SearchSettings
) -> Iterator[Column]:
    """Yield one search column over ``text`` per block of items, to limit each broadcast's size."""
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), utf8("text").alias("text")
    )
    total_bytes = items.agg(F.sum(length("text") + _ITEM_BYTES)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / settings.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    for i in range(n_blocks):
        yield _build_search_column(items.filter(block_id == i).distinct(), settings)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs that meet the containment threshold.

    Also returns ``n_shingles`` (the item's distinct shingle count), ``n_shared`` (how many occur in
    the document) and ``containment`` (``n_shared / n_shingles``). Documents are not shuffled.

    Documents and items whose text is null or shorter than one shingle never match. Items are
    deduplicated, duplicate documents are each reported, and other columns are ignored.
    """
    # Use inline_outer so Spark does not infer a filter that runs the search a second time.
    matches = union_all(
        docs.select("doc_id", inline_outer(search))
        for search in _iter_search_columns(benchmark, settings)
    )
    containment = col("n_shared") / col("n_shingles")
    return matches.filter(col("n_shared").isNotNull()).withColumn(
        "containment", containment
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would match, preserving all columns."""
    for i, search in enumerate(_iter_search_columns(benchmark, settings)):
        # Materialize between blocks so a task never holds several blocks at once.
        docs = (materialize(docs) if i else docs).filter(F.size(search) == 0)
    return docs
