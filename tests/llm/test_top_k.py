import math
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adyield.llm.top_k import quantize, threshold_search, top_inner_products
from tests.llm.support import collect_multiset, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    hits = Counter()
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        hits.update(
            (query_id, rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(scored[:k], 1)
        )
    return hits


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_early_termination_matches_brute_force_including_ties(vectors, k):
    matrix = np.array(vectors)
    ids = np.arange(len(vectors))
    _, hit_indices, scores, _ = threshold_search(matrix[:1], ids[:1], matrix, ids, k)
    expected = brute_force_top_k([(0, vectors[0])], list(enumerate(vectors)), k)
    assert sorted(zip(hit_indices.tolist(), scores.tolist())) == sorted(
        hit[2:] for hit in expected
    )


def test_threshold_bound_limits_search_depth():
    matrix = np.random.default_rng(1).normal(0, 100, (5_000, 3)).astype(np.int64)
    *_, depths = threshold_search(
        matrix[:20], np.arange(20), matrix, np.arange(5_000), 5
    )
    assert depths.max() < 500


def test_tiled_search_matches_brute_force(spark, like_a_large_input):
    rng = random.Random(3)
    rows = [(vec_id, [rng.randint(-3, 3) for _ in range(6)]) for vec_id in range(150)]
    rows += [(vec_id, [3] * 6) for vec_id in range(150, 230)]
    rows += [
        (0, rows[0][1]),
        (7, rows[7][1]),
        (240, []),
        (250, [9, 9]),
        (260, [2**30] * 7),
    ]
    invalid_rows = [(None, [9] * 6), (270, None), (280, [9, None])]
    vectors_df = with_conflicting_columns(
        table(spark, rows + invalid_rows, VECTOR_SCHEMA)
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 6, 8, 40
    )
    assert collect_multiset(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 10 == 0], rows, 6
    )


def test_returns_all_hits_when_fewer_than_k_and_saturates_on_overflow(spark):
    vectors_df = table(spark, [(0, [2**62]), (1, [2**62]), (2, [-1])], VECTOR_SCHEMA)
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 20)
    assert collect_multiset(result_df) == {
        (0, 1, 1, 2**63 - 1): 1,
        (0, 2, 2, -(2**62)): 1,
    }


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark, [([0.5, -0.01, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert df.select(quantize("embedding", 64)).first()[0] == [32, -1, None, None, None]
