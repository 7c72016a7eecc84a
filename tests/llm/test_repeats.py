import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adyield.llm import queries
from adyield.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from adyield.llm.suffixes import longest_previous_factors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    get_physical_plan,
    prose,
    table,
    with_conflicting_columns,
)


def brute_force_spans(texts, min_length, keep_first):
    """Return the repeated byte spans of each text. ``texts`` must be in corpus order."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter()
    if not keep_first:
        window_counts.update(
            text[pos : pos + min_length] for text in texts for pos in range(len(text))
        )
    spans_per_text = []
    for text in texts:
        covered = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            window = text[pos : pos + min_length]
            window_counts[window] += keep_first
            if window_counts[window] > 1:
                covered[pos : pos + min_length] = b"x" * min_length
        spans_per_text.append([run.span() for run in re.finditer(b"x+", covered)])
    return spans_per_text


def collect_spans(docs_df, settings):
    rows = find_repeats(docs_df, settings).select("doc_id", "repeats").collect()
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def generate_repetitive_texts(min_length):
    rng = random.Random(5)
    passage = prose(1, min_length // 2)
    boundary_text = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=2 * min_length))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3_000,
        "a" * min_length,
        "é" * min_length,
        prose(2, 9_000),
        prose(2, 9_000),
    ]
    texts += [
        f"{prose(n, n % 9)} {passage[: rng.randrange(len(passage))]}{n}"
        for n in range(60)
    ]
    texts += [f"{prose(n, 12)} {passage} {prose(-n - 99, 12)}" for n in range(100, 160)]
    texts += [
        f"{n}{boundary_text[:min_length]}{n}{boundary_text[min_length + 1 :]}{n}"
        for n in range(2)
    ]
    texts += [f"{prose(3, 80)} | {prose(4, 50)} | {prose(3, 80)}"]
    # A passage split across two adjacent documents must not count as a duplicate.
    unsplit = "".join(rng.choices("0123456789", k=min_length + 2))
    return [*texts, unsplit, unsplit[: min_length // 2], unsplit[min_length // 2 :]]


@settings(deadline=None, database=None, max_examples=200)
@given(st.text("ab", min_size=1, max_size=70))
def test_longest_previous_factors_match_brute_force(text):
    def lcp_length(left, right):
        return len(commonprefix([text[left:], text[right:]]))

    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [0, *map(lcp_length, suffix_array, suffix_array[1:])]
    factors, sources = longest_previous_factors(np.array(suffix_array), np.array(lcp))
    for pos, factor, source in zip(suffix_array, factors, sources):
        assert factor == max(
            (lcp_length(pos, prev_pos) for prev_pos in range(pos)), default=0
        )
        assert not factor or (
            suffix_array[source] < pos
            and lcp_length(pos, suffix_array[source]) == factor
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_spans_match_brute_force(spark, keep_first):
    texts = generate_repetitive_texts(200)
    actual = collect_spans(
        documents(spark, texts), RepeatSettings(keep_first=keep_first)
    )
    assert actual == brute_force_spans(texts, 200, keep_first)


@pytest.mark.parametrize(("length", "keep_first"), [(200, False), (40, True)])
def test_splitting_skewed_buckets_preserves_spans(
    spark, like_a_large_input, length, keep_first
):
    texts = generate_repetitive_texts(length)
    actual = collect_spans(
        documents(spark, texts), RepeatSettings(length, keep_first, bucket_runs=3)
    )
    assert actual == brute_force_spans(texts, length, keep_first)


def test_short_repeats_in_a_small_alphabet(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    assert collect_spans(
        documents(spark, texts), RepeatSettings(11)
    ) == brute_force_spans(texts, 11, True)


def test_duplicate_rows_tie_for_first_occurrence(spark):
    text = prose(1, 60)
    docs_df = table(spark, [(1, text), (1, text)])
    assert collect_spans(docs_df, RepeatSettings()) == [[], []]
    assert (
        collect_spans(docs_df, RepeatSettings(keep_first=False))
        == [[(0, len(text.encode()))]] * 2
    )


def test_removal_preserves_first_occurrence_and_multibyte_characters(spark):
    # The accented letters on either side of the passage differ in only one of their two bytes.
    passage = prose(1, 60)
    rows = [
        (1, f"é{passage}é"),
        (2, f"ĩ{passage}è"),
        (None, passage),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduped_df = remove_repeats(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and get_physical_plan(deduped_df).count("ArrowEvalPython") == 1
    )
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [rows[0], (2, "ĩè"), (3, None), (4, "")]
    )


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = Counter()
    spans_per_text = brute_force_spans(docs["text"], 200, keep_first=False)
    for doc_id, text, spans in zip(docs["doc_id"], docs["text"], spans_per_text):
        deduped = original = text.encode()
        for start, end in reversed(spans):
            deduped = deduped[:start] + deduped[end:]
        digest = sha256(deduped).hexdigest()
        expected[
            doc_id, len(original), len(original) - len(deduped), len(spans), digest
        ] += 1
    assert (
        collect_multiset(queries.repeated_passages(spark, str(data_root / "sf0.001")))
        == expected
    )
