import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from adyield.llm import vocabulary
from adyield.llm.words import min_hashes, shingle, split_words
from tests.llm.support import prose


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB1 é\n—.Ñ日😀\x00", max_size=30), max_size=6))
def test_split_words_finds_alphanumeric_tokens_and_hashes_them_consistently(texts):
    words = split_words(pa.array(texts, pa.string()))
    text_bytes = "".join(texts).encode()
    tokens = [
        text_bytes[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text) for text in texts]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    pairs = set(zip(map(str.lower, tokens), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_shingles_do_not_cross_document_boundaries():
    shingles, offsets = shingle(
        split_words(pa.array(["a b c", "", "d", "A, b! c d"])), 3
    )
    assert offsets.tolist() == [0, 1, 1, 1, 3]
    assert shingles[0] == shingles[1] != shingles[2]


def test_minhash_estimates_jaccard_similarity_with_expected_variance():
    word_lists = [prose(seed, 100).split() for seed in range(400)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:90], words[10:])
    ]
    signatures = min_hashes(*shingle(split_words(pa.array(texts)), 1), 160)
    similarities = (signatures[:, ::2] == signatures[:, 1::2]).mean(axis=0)
    assert abs(similarities.mean() - 0.8) < 0.01
    assert similarities.std() < 1.15 * np.sqrt(0.8 * 0.2 / 160)


def test_word_cache_resets_when_full_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(vocabulary, "_WORD_BYTES", 500)
    monkeypatch.setattr(vocabulary, "_SLOT_BITS", 4)
    cache = vocabulary.WordCache(b" ")
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return [np.array(list(word), np.int32).tobytes() for word in words]

    for text in [
        *(prose(seed % 5, 20) for seed in range(20)),
        prose(9, 200),
        "again",
        "again",
    ]:
        token_ids, offsets = cache.apply(pa.array(["", text]), encode_words)
        assert bytes(token_ids.tolist()) == text.encode() and offsets.tolist() == [
            0,
            0,
            len(token_ids),
        ]
    assert cache_misses.count(b"again") == 1
