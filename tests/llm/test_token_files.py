import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from adyield.llm import frames, queries
from adyield.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from adyield.llm.vocabulary import tokenizer_file
from adyield.llm.word_tokenizer import WordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

WORD_BPE_PATH = tokenizer_file("word_bpe_49k.json")


def encode_with_reference_tokenizer(texts, path=WORD_BPE_PATH):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.integers(1000, 1010) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 9),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 300),
    st.integers(0, 600),
)
def test_any_segment_range_round_trips(values, n_repeats, percentile, start, stop):
    ids = values * n_repeats
    segment = frames.pack(np.array(ids, np.uint32), percentile)
    assert frames.unpack(segment).tolist() == ids
    assert frames.unpack(segment, start, stop).tolist() == ids[start:stop]


def test_outliers_do_not_increase_block_bit_width():
    ids = 40_000 + np.arange(12_800) % 16
    ids[::50] = 2**31
    patched = frames.pack(ids, 90)
    unpatched = frames.pack(ids, 100)
    assert len(patched) < 0.75 * len(ids) and len(unpatched) > 3.8 * len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_preserves_token_ids(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = WordTokenizer(tokenizer_json, by_word=True)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = [*" \n\t\u00a0.,'sSJI1é\u030c\u0307ΣİßǅЖʰ", " J", " I"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(st.sampled_from(parts), max_size=15).map("".join), min_size=1)
    )
    @example(
        [f" {letter} {letter}{letter} a{letter}" for letter in map(chr, range(0x600))]
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_contain_all_documents_in_order(
    spark, tmp_path, like_a_large_input, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 160_000),
        *(prose(seed, 30) for seed in range(1, 60)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    write_token_files(docs_df, str(tmp_path), tokenizer_file(name), end_id=1)
    rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    expected = encode_with_reference_tokenizer(texts, tokenizer_file(name))
    assert [unpack_token_ids(row.ids) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [*map(len, expected)]
    ).tolist()

    stream = [token for ids in expected for token in ids]
    start = len(stream) - 9_000
    stop = len(stream) - 77
    chunks = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
    assert len(chunks) > 2 and chunks[0].start == start
    assert (
        unpack_token_ids(b"".join(chunk.ids for chunk in chunks)) == stream[start:stop]
    )


def test_null_and_duplicate_doc_ids_are_all_written(spark, tmp_path):
    rows = [(5, "b"), (None, "c"), (5, "b"), (5, "a"), (-1, None)]
    write_token_files(
        table(spark, rows), str(tmp_path), WORD_BPE_PATH, end_id=1, by_word=False
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row[:2] for row in actual] == [(None, 0), (-1, 2), (5, 3), (5, 5), (5, 7)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, rows), str(tmp_path), WORD_BPE_PATH, end_id=1)


def test_query_checksums_match_reference_tokenizer(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected, start = [], 0
    for doc_id, ids in zip(
        docs["doc_id"], encode_with_reference_tokenizer(docs["text"])
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    result_df = queries.token_file_round_trip(spark, str(data_root / "sf0.01"))
    assert sorted(map(tuple, result_df.collect())) == expected
