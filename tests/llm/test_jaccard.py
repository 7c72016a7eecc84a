import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from adyield.llm import jaccard, queries
from adyield.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    assign_similarity_classes,
)
from adyield.llm.jaccard_tiles import HASHES, find_candidate_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    reference_shingles,
    reference_words,
    prose,
    table,
    with_conflicting_columns,
)


def brute_force(rows, symbols=True):
    shingle_sets = [
        reference_shingles(text, symbols)
        or {tuple(reference_words(text, symbols)) or text or ""}
        for _, text in rows
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    adjacency = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        adjacency.append(
            [
                j
                for j, overlap in overlaps.items()
                if overlap / len(shingles | shingle_sets[j]) >= 0.8
            ]
        )
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        component, visited = [i], {i}
        for node in component:
            component.extend(set(adjacency[node]) - visited)
            visited.update(adjacency[node])
        min_doc_id = min({rows[node][0] for node in component} - {None}, default=None)
        expected[doc_id, min_doc_id, len(component), len(adjacency[i])] += 1
    return expected


def perturb_text(text, n_changes, seed):
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_changes):
        words[pos] = f"changed{seed}x{pos}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    chain = prose(1, 400).split()
    base = prose(2, 150)
    passage = prose(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[2:],
        "Two words",
        "two\nWORDS",
        "two, words!",
        "words two",
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [perturb_text(base, seed % 5, seed) for seed in range(70)]
    texts += [f"{passage} {prose(seed, 15)}" for seed in range(100, 140)]
    texts += [
        prose(4, 104),
        " ".join(prose(4, 104).split()[:84]),
        " ".join(prose(4, 83).split()),
    ]
    texts += [prose(5, 170_000), perturb_text(prose(5, 170_000), 300, 1)]
    id_edge_cases = [
        (None, base),
        (None, prose(6, 9)),
        (30, texts[30]),
        (30, prose(7, 9)),
    ]
    return [*enumerate(texts), *id_edge_cases]


def test_classes_and_edge_counts_match_brute_force_across_tiles(
    spark, rows, like_a_large_input
):
    docs_df = with_conflicting_columns(table(spark, rows))
    assert collect_multiset(
        assign_similarity_classes(docs_df, JoinSettings(block_texts=16))
    ) == brute_force(rows)


def test_large_near_duplicate_clusters_avoid_pairwise_comparison(spark, monkeypatch):
    bases = prose(1, 150), prose(2, 150)
    texts = [perturb_text(bases[seed % 2], 1, seed) for seed in range(400)]
    texts += [
        perturb_text(bases[0], 2 + seed % 3, seed) for seed in range(400, 412)
    ] + texts[:9]
    row_counts = []
    original_by_tile = jaccard._by_tile

    def spy_by_tile(df):
        row_counts.append(df.count())
        return original_by_tile(df)

    monkeypatch.setattr(jaccard, "_by_tile", spy_by_tile)
    result_df = assign_similarity_classes(
        table(spark, enumerate(texts)), JoinSettings(block_texts=16)
    )
    assert collect_multiset(result_df) == brute_force(list(enumerate(texts)))
    assert max(row_counts) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark, rows):
    docs_df = with_conflicting_columns(table(spark, [*rows, rows[4]]))
    deduped_df = drop_near_duplicates(docs_df, JoinSettings(symbols=False))
    assert deduped_df.columns == docs_df.columns
    classes = {
        (class_id, size) for _, class_id, size, _ in brute_force(rows, symbols=False)
    }
    assert collect_multiset(deduped_df, "doc_id", "key") == Counter(
        (class_id, "mine") for class_id, _ in classes
    )


def test_min_matches_is_where_posterior_crosses_tolerance():
    settings = JoinSettings(tolerance=1e-4)
    similarity = np.linspace(0, 1, 200_001)

    def posterior(n_matches, n_hashes):
        likelihood = similarity**n_matches * (1 - similarity) ** (n_hashes - n_matches)
        return likelihood[similarity >= 0.8].sum() / likelihood.sum()

    for n_hashes in (32, 96, 160):
        min_matches = settings.fewest_matches(n_hashes)
        assert (
            posterior(min_matches - 1, n_hashes)
            < 1e-4
            <= posterior(min_matches, n_hashes)
        )


def test_prunes_low_similarity_candidates_that_share_a_band():
    signatures = np.arange(4 * HASHES, dtype=np.uint16).reshape(4, HASHES)
    for row, n_shared in ((1, 5), (2, 70), (3, 125)):
        signatures[row, :n_shared] = signatures[0, :n_shared]
    left_indices, right_indices = find_candidate_pairs(signatures, 4, JoinSettings())
    assert list(zip(left_indices, right_indices)) == [(0, 3)]


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pydict()
    result_df = queries.near_duplicate_classes(spark, str(data_root / "sf0.01"))
    assert collect_multiset(result_df) == brute_force(
        list(zip(docs["doc_id"], docs["text"]))
    )
