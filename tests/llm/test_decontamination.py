from collections import Counter

import pytest

from adyield.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    reference_shingles,
    get_physical_plan,
    prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
ITEMS = [
    (n, prose(f"item{n}", size))
    for n, size in enumerate([5, 6, 9, 14, 24, 54, 300, 2_000])
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "a"),
    (None, prose("item3", 14)),
    ITEMS[4],
]


def make_contaminated_rows():
    texts = [*EDGE_CASE_TEXTS, f"{prose(0, 100_000)} {ITEMS[3][1]} {prose(1, 70_000)}"]
    for n, item in ITEMS:
        words = item.split()
        threshold_words = 4 + round(0.8 * (len(words) - 4))
        midpoint = len(words) // 2
        leaks = [
            item.upper().replace(" ", ",\n"),
            " ".join(words[:threshold_words]),
            " ".join(words[: threshold_words - 1]),
            " ".join([*words[midpoint - 2 :], prose(n, 500), *words[: midpoint + 2]]),
        ]
        texts += [
            f"{prose(f'{n}{leak}', 40)} {leak} {prose(leak, 7)}" for leak in leaks
        ] + [item]
    return [*enumerate(texts), (None, ITEMS[2][1]), (None, ITEMS[2][1])]


def brute_force(rows, items, threshold):
    matches = Counter()
    for doc_id, text in rows:
        doc_shingles = reference_shingles(text)
        for item_id, item in set(items):
            item_shingles = reference_shingles(item)
            if (
                item_shingles
                and (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                )
                >= threshold
            ):
                matches[
                    doc_id,
                    item_id,
                    len(item_shingles),
                    len(item_shingles & doc_shingles),
                    containment,
                ] += 1
    return matches


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(threshold=0.3),
        SearchSettings(block_bytes=5_000),
    ],
)
def test_find_contamination_matches_brute_force(spark, settings):
    rows = make_contaminated_rows()
    items = ITEMS + EDGE_CASE_ITEMS
    docs_df = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "0 AS item_id"
    )
    result_df = find_contamination(
        docs_df, table(spark, items, BENCHMARK_SCHEMA), settings
    )
    assert collect_multiset(result_df) == brute_force(rows, items, settings.threshold)


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, f"{prose(1, 50)} {ITEMS[4][1]}"),
        (1, prose(1, 50)),
        (2, None),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    settings = SearchSettings(block_bytes=10_000)
    clean_df = drop_contaminated(
        docs_df, table(spark, ITEMS + EDGE_CASE_ITEMS, BENCHMARK_SCHEMA), settings
    )
    assert clean_df.columns == docs_df.columns and collect_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(rows[1:])
    assert drop_contaminated(
        docs_df, table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(rows)


def test_search_udf_is_evaluated_once(spark):
    result_df = find_contamination(
        table(spark, [(1, "x")]), table(spark, ITEMS, BENCHMARK_SCHEMA)
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
