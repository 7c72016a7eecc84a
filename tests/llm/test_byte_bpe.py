import sys
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from adyield.llm import queries
from adyield.llm.byte_bpe import SPLIT_PATTERN, TreeEncoder, read_ranks
from adyield.llm.vocabulary import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, table

RANKS = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
ENCODER = TreeEncoder(RANKS)


def build_reference_encoder(ranks=RANKS, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODER = build_reference_encoder()


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab-=e0", max_size=80), st.text("ab-=e0", max_size=80))
def test_join_matches_encoding_of_concatenated_bytes(left, right):
    encodings = ENCODER.merge(left.encode()), ENCODER.merge(right.encode())
    assert ENCODER.join(*encodings) == ENCODER.merge((left + right).encode())


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=150),
)
def test_ids_match_tiktoken_for_arbitrary_ranks(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    actual = TreeEncoder(ranks, ".+").encode(pa.array([text]))
    assert actual.to_pylist() == [
        build_reference_encoder(ranks, ".+").encode_ordinary(text)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\r\u00a0\u2003\x1f'sté1.日", max_size=20) | st.text(), min_size=1
    )
)
@example(["a\n\n", "b  ", "c"])
def test_word_splitting_preserves_token_ids(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(
        map(REFERENCE_ENCODER.encode_ordinary, texts)
    )


def test_recent_unicode_characters_match_tiktoken():
    stdlib_alnum = (chr(code) for code in range(sys.maxunicode) if chr(code).isalnum())
    regex_alnum = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode)))
    )
    texts = [
        f"{char}'s 1{char}2 ({char})"
        for char in sorted({*regex_alnum} - {*stdlib_alnum})
    ]
    actual = ENCODER.encode(pa.array(texts, pa.string())).to_pylist()
    assert (
        sum(
            ids != REFERENCE_ENCODER.encode_ordinary(text)
            for ids, text in zip(actual, texts)
        )
        == 0
    )


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        "=" * 5_003,
        prose(1, 200_000),
    ]
    codec = queries.load_byte_pair_codec(spark)
    encoded_df = documents(spark, texts).withColumn("ids", codec.encode("text"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == REFERENCE_ENCODER.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = table(
        spark,
        [(0, None), (1, []), (2, [64, -5, None, 60_000])],
        "n int, ids array<int>",
    )
    decoded_df = ids_df.select("n", queries.load_byte_pair_codec(spark).decode("ids"))
    assert dict(decoded_df.collect()) == {
        0: b"",
        1: b"",
        2: "a\ufffd\ufffd\ufffd".encode(),
    }


def test_query_digests_match_tiktoken(spark, data_root):
    expected = set()
    for doc in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        ids = REFERENCE_ENCODER.encode_ordinary(doc["text"])
        texts = " ".join(map(str, ids)), doc["text"]
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.add((doc["doc_id"], len(ids), *digests))
    result_df = queries.byte_bpe_round_trip(spark, str(data_root / "sf0.01"))
    assert set(map(tuple, result_df.collect())) == expected
