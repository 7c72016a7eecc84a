from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adyield.llm import queries
from adyield.llm.crf import forward_backward
from adyield.llm.toxicity import drop_toxic, fit_to_labels, fit_to_spans, score_toxicity
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    insulting,
    prose,
    table,
    with_conflicting_columns,
)


def extract_span_texts(row):
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(insulting if n % 4 == 0 else prose)(n, 20 + n) for n in range(240)]
    # Near-duplicates of one toxic text must not cause its benign words to score as toxic.
    texts += [f"{texts[40]} {n}" for n in range(5)]
    labels = [(n, int(n % 4 == 0 or n >= 240)) for n in range(len(texts))]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (500, 1), (501, 0), (999, 1)]
    docs_df = table(
        spark, [*enumerate(texts), (500, None), (501, ""), (None, texts[1])]
    )
    return fit_to_labels(
        docs_df.selectExpr("*", "1 AS toxic"), table(spark, labels, LABELS_SCHEMA)
    )


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(0).normal(0, 3, 11)
    has_previous = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1, 1, 1], bool)
    tags = np.array(list(product([0, 1], repeat=len(scores))))
    pair_tags = tags * np.roll(tags, 1, axis=1) * has_previous
    weights = np.exp(tags @ scores + 1.7 * pair_tags.sum(axis=1))
    unary, pairwise = forward_backward(scores, 1.7, has_previous)
    assert np.allclose(unary, weights @ tags / weights.sum())
    assert np.allclose(pairwise, weights @ pair_tags / weights.sum())


def test_spans_locate_insults_including_unseen_variants(spark, model):
    text = (
        f"É😀 {prose(40, 30)} Zwork, {prose(901, 20)} wyzquolo! {prose(902, 9)} yexxy"
    )
    row = (
        score_toxicity(documents(spark, ["ñ", text]), model).where("doc_id = 1").first()
    )
    assert row.score > 0.5 and extract_span_texts(row) == ["Zwork", "wyzquolo", "yexxy"]


def test_keeps_edge_case_and_long_clean_texts_and_drops_long_toxic_text(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS, prose(40, 60), prose(903, 200_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_texts, insulting(904, 200_000)])
    )
    scores = dict(score_toxicity(docs_df, model).select("doc_id", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == min(scores.values())
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and set(
        collect_multiset(filtered_df, "text")
    ) == {(text,) for text in clean_texts}


def test_span_training_learns_toxic_phrases_made_of_benign_words(spark):
    rows = []
    for n in range(150):
        prefix = f"{prose(n, 5)} soggy {prose(n + 200, 3)} turnip {prose(n + 400, 3)} "
        span = {"start": len(prefix), "end": len(prefix) + len("soggy turnip")}
        rows += [(f"{prefix}soggy turnip", True, [span]), (f"{prefix}{n}", False, None)]
    schema = "text string, toxic boolean, spans array<struct<start: int, end: int>>"
    model = fit_to_spans(table(spark, [*rows, (None, None, None)], schema))
    texts = ["you soggy turnip", "a soggy day and one turnip"]
    toxic_row, benign_row = sorted(
        score_toxicity(documents(spark, texts), model).collect()
    )
    assert (
        extract_span_texts(toxic_row) == ["soggy turnip"]
        and extract_span_texts(benign_row) == []
    )
    assert toxic_row.score > 0.5 > benign_row.score


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir)).drop("spans").toPandas()
    assert (scores.held_out == [crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id]).all()
    holdout = scores[scores.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    true_positives = (holdout.predicted * holdout.toxic).sum()
    assert (
        true_positives / holdout.toxic.sum() > 0.8
        and true_positives / holdout.predicted.sum() > 0.9
    )


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= crc32(b"%d" % label["doc_id"]) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(data_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    before, after = (
        dict(
            queries.toxicity_scores(spark, str(input_dir))
            .select("doc_id", "score")
            .collect()
        )
        for input_dir in (data_dir, tmp_path)
    )
    assert after == pytest.approx(before)
