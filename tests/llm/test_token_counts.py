import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from adyield.llm import queries
from adyield.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from adyield.llm.vocabulary import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

PIECE_VOCABULARY = UnigramVocabulary.from_sentencepiece(
    tokenizer_file("piece_bpe_32k.model")
)


def build_reference_tokenizer(vocabulary):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((token, 0.0) for token in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("aab é", max_size=25),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    actual = PieceCounter(vocabulary).count(pa.array([f" {text}"]))
    assert actual.to_pylist() == [
        len(build_reference_tokenizer(vocabulary).encode(f" {text}"))
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert PieceCounter(UnigramVocabulary(scores)).count_word("▁abc") == 3


def test_counts_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "▁starts marked",
        prose(2, 160_000),
        "x" * 50_000,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    result_df = count_tokens(docs_df, PIECE_VOCABULARY)
    tokenizer = build_reference_tokenizer(PIECE_VOCABULARY)
    assert result_df.columns == docs_df.columns
    expected = {
        doc_id: len(tokenizer.encode(text or "")) for doc_id, text in enumerate(texts)
    }
    assert dict(result_df.select("doc_id", "n_tokens").collect()) == expected


def test_only_unigram_tokenizers_load_from_json(tmp_path):
    build_reference_tokenizer(UnigramVocabulary({"a": -1.5}, byte_fallback=True)).save(
        str(tmp_path / "own.json")
    )
    loaded = UnigramVocabulary.from_json(tmp_path / "own.json")
    assert loaded.scores["a"] == -1.5 and loaded.byte_fallback
    with pytest.raises(ValueError, match="not a unigram"):
        UnigramVocabulary.from_json(tokenizer_file("word_bpe_49k.json"))


def test_query_counts_match_reference_tokenizer(spark, data_root):
    tokenizer = build_reference_tokenizer(PIECE_VOCABULARY)
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    result_df = queries.unigram_token_counts(spark, str(data_root / "sf0.01"))
    expected = {doc["doc_id"]: len(tokenizer.encode(doc["text"])) for doc in docs}
    assert dict(result_df.collect()) == expected
