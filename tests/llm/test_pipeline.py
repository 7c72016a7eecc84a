import pytest

import corpus_pipeline
from adyield.llm.queries import load_byte_pair_codec
from adyield.sources.scratch import materialize
from tests.llm.support import (
    LABELS_SCHEMA,
    insulting,
    prose,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose("item", 20)
PASSAGE = prose("passage", 60)

TEXTS = {n: (insulting if n % 4 == 0 else prose)(n, 100) for n in range(120)}
INJECTED_TEXTS = {
    200: TEXTS[1],
    201: f"{TEXTS[2]} changed",
    202: f"{prose(202, 80)}<{PASSAGE}>",
    203: f"{prose(203, 80)}[{PASSAGE}]",
    204: f"{prose(204, 80)} {ITEM}",
    205: insulting(205, 90),
    206: None,
    207: "",
}


def write_tables(spark, output_dir, texts):
    docs = [
        (doc_id, text, None, "made-up", len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, docs + docs[:2], DOCUMENTS_SCHEMA)
        ),
        "labels": table(
            spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in TEXTS], LABELS_SCHEMA
        ),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), TEXTS | INJECTED_TEXTS
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_removes_only_expected_documents(outputs):
    ids = [{row.doc_id for row in df.collect()} for df in outputs]
    toxic_ids = {205, *range(0, 120, 4)}
    removed_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert removed_ids == [toxic_ids, {200, 201, 207}, set(), {204}, set()]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_token_ids_decode_to_cleaned_text(spark, outputs):
    cleaned = {row.doc_id: row for row in outputs[-2].collect()}
    assert (
        cleaned[202].text == INJECTED_TEXTS[202]
        and cleaned[203].text == f"{prose(203, 80)}[]"
    )
    assert cleaned[203].n_chars == len(cleaned[203].text)
    decoded_df = outputs[-1].select(
        "doc_id", load_byte_pair_codec(spark).decode("ids").cast("string")
    )
    assert sorted(map(tuple, decoded_df.collect())) == [
        (doc_id, cleaned[doc_id].text or "") for doc_id in sorted(cleaned)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
