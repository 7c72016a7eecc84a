"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor 2001).

The corpus is partitioned into shards and the queries into blocks, both of bounded size, and each
task searches one shard for one query block. It sorts the shard along every dimension and scans the
sorted lists, descending where a query's weight is positive and ascending where it is negative.
Every vector encountered is scored in full. The values at the current depth give an upper bound on
the score of any unseen vector, so a query stops once that bound falls below its kth-best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from adyield.functions.columns import ColumnLike
from adyield.llm.arrays import concat_ranges, offsets_to_row_indices, from_list_array
from adyield.llm.tasks import prepare_workers
from adyield.sources.scratch import materialize

_LONG = np.iinfo(np.int64)


def quantize(vector: ColumnLike, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, computed in double precision.

    Null and non-finite components become null.
    """

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector, quantize_component)


def threshold_search(
    queries: np.ndarray,
    query_ids: np.ndarray,
    corpus: np.ndarray,
    corpus_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the top ``k`` vectors for each query. ``corpus`` must be sorted by id.

    Returns the query index, corpus index and score of every hit, and each query's scan depth.
    """
    size = len(corpus)
    dims = np.arange(corpus.shape[1])
    order = np.argsort(corpus, axis=0)
    # Doubles represent integers exactly up to 2**53; fall back to Python ints for larger keys.
    max_score = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(corpus.astype(float)).max()
    )
    dtype = float if (max_score + 1) * size < 2**52 else object
    queries = queries.astype(dtype)
    corpus = corpus.astype(dtype)

    # The composite key score * size + (size - 1 - index) ranks hits by score, then by smaller id.
    top_keys = np.full((len(queries), k), -math.inf, dtype)
    active = np.arange(len(queries))
    depths = np.zeros(len(queries), np.int64)
    seen, depth = np.zeros(size, bool), 0
    while len(active) and not seen.all():
        weights = queries[active]
        prev_depth = depth
        depth = min(size, depth + 1 + depth // 2)
        from_top = order[size - depth : size - prev_depth, (weights >= 0).any(axis=0)]
        from_bottom = order[prev_depth:depth, (weights < 0).any(axis=0)]
        candidates = np.concatenate([from_top.ravel(), from_bottom.ravel()])
        candidates = np.unique(candidates[~seen[candidates]])
        seen[candidates] = True

        keys = weights @ (corpus[candidates].T * size) + (size - 1 - candidates).astype(
            dtype
        )
        keys[query_ids[active, None] == corpus_ids[candidates]] = -math.inf
        keys = np.partition(np.hstack([top_keys[active], keys]), -k, axis=1)[:, -k:]
        top_keys[active], depths[active] = keys, depth

        upper = corpus[order[size - depth], dims]
        lower = corpus[order[depth - 1], dims]
        threshold = np.maximum(weights, 0) @ upper + np.minimum(weights, 0) @ lower
        active = active[threshold * size + (size - 1) > keys[:, 0]]

    query_idx, hit_idx = np.nonzero(top_keys > -math.inf)
    keys = top_keys[query_idx, hit_idx]
    scores = np.clip(keys // size, _LONG.min, _LONG.max).astype(np.int64)
    return query_idx, size - 1 - (keys % size).astype(np.int64), scores, depths


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    ragged = [from_list_array(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in ragged)
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, (values, offsets) in zip(matrices, ragged):
        matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            values
        )
    return matrices


def _search_tile(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus = corpus.sort_by("vec_id")
    query_idx = corpus_idx = scores = np.empty(0, np.int64)
    if len(queries) and len(corpus):
        weights, vectors = _to_padded_matrices(queries, corpus)
        query_idx, corpus_idx, scores, _ = threshold_search(
            weights,
            queries["vec_id"].to_numpy(),
            vectors,
            corpus["vec_id"].to_numpy(),
            k,
        )
    return pa.table(
        {
            "query_no": queries["row_no"].take(query_idx),
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": corpus["vec_id"].take(corpus_idx),
            "score": scores,
        }
    )


def _partition_vectors(
    df: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, Column]:
    """Hash valid vectors into groups of about ``group_size`` rows.

    Returns the vectors with their group id, and a generator expression that emits every group id.
    """
    valid_df = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    ).filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )
    # Materialized row numbers avoid skew from duplicate rows and are stable across task retries.
    numbered_df = materialize(
        valid_df.withColumn("row_no", monotonically_increasing_id())
    )
    n_groups = max(1, math.ceil(numbered_df.count() / group_size))
    assigned_df = numbered_df.withColumn(
        group_col, pmod(F.hash("row_no"), lit(n_groups))
    )
    return assigned_df, explode(sequence(lit(0), lit(n_groups - 1)))


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    block_size: int = 1024,
    shard_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` corpus vectors with the highest inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector``; see :func:`quantize`. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and
    vectors with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Neither
    input is deduplicated. Shorter vectors are zero-padded. Scores that overflow 64 bits are clamped
    to the int64 range, and the clamped value is used for both output and ranking.
    """
    blocks, all_block_ids = _partition_vectors(queries, "block", block_size)
    shards, all_shard_ids = _partition_vectors(corpus, "shard", shard_size)
    prepare_workers()
    hits = (
        blocks.withColumn("shard", all_shard_ids)
        .groupBy("block", "shard")
        .cogroup(shards.withColumn("block", all_block_ids).groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "query_no long, query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
