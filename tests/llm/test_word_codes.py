"""Tests that dictionary encoding preserves word equality exactly while using fewer bytes."""

import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelhouse.llm.texts import Words
from reelhouse.llm.word_codes import Codebook, split_encoded_words
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

# A small alphabet makes words repeat. Its bytes mimic word codes, hex-encoded words and invalid UTF-8.
TEXTS = st.lists(st.sampled_from(b"  \t\n\x00\x01\x1f!!02a\xff")).map(bytes)


def encode_texts(texts, common_words):
    words = Words.of(pa.array(texts, pa.large_binary()))
    codes, word_offsets = Codebook(pa.array(common_words, pa.binary())).encode(
        *words.numbered()
    )
    text_offsets = word_offsets[words.text_bounds]
    return [
        codes[start:end].tobytes() for start, end in zip(text_offsets, text_offsets[1:])
    ]


@settings(max_examples=300)
@given(st.lists(TEXTS, min_size=1), st.integers(0, 40))
@example([b"", b" "], 0)
@example([b"! !\x00 210020 2100 \x00"], 30)
def test_encoding_preserves_word_equality(texts, num_unused_words):
    common_words = [b"w%d" % i for i in range(num_unused_words)] + list(
        dict.fromkeys(texts[0].split())
    )[::3]
    encoded_texts = encode_texts(texts, common_words)
    original_words = Words.of(pa.array(texts))
    encoded_words = split_encoded_words(pa.array(encoded_texts))
    assert encoded_words.numbered()[0].tolist() == original_words.numbered()[0].tolist()
    assert encoded_words.text_bounds.tolist() == original_words.text_bounds.tolist()
    assert b"\n" not in b"".join(encoded_texts)


def test_frequent_words_get_shorter_codes():
    words = [b"word%d" % i for i in range(7000)]
    codes = encode_texts([*words, b"rare"], words)
    assert len(set(codes)) == len(codes)
    assert [len(code) for code in codes] == [1] * 30 + [2] * 6690 + [3] * 280 + [5]


def test_codebook_is_limited_to_most_frequent_words(spark):
    docs_df = create_documents_df(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[-1:] * 9, " b\tb\nb b é é é a "]),
    )
    assert Codebook.learn(docs_df, most_words=3).common_words.to_pylist() == [
        b"b",
        "é".encode(),
        b"a",
    ]


@pytest.mark.parametrize("texts", [[], [None, " "], ["again " * 9000]])
def test_compression_round_trips_with_minimal_training_data(spark, texts):
    codebook = Codebook.learn(create_documents_df(spark, enumerate(texts)))
    for payload in (b"", b"other words "):
        assert (
            codebook.unpacker().decompress(codebook.packer().compress(payload))
            == payload
        )


def test_codebook_improves_compression_of_single_string(spark):
    codebook = Codebook.learn(
        create_documents_df(
            spark, ((seed, generate_text(seed, 500)) for seed in range(100))
        )
    )
    text = generate_text("unseen", 28)
    codes = codebook.encode(*Words.of(pa.array([text])).numbered())[0].tobytes()
    compressed = codebook.packer().compress(codes)
    assert codebook.dictionary and codebook.unpacker().decompress(compressed) == codes
    assert len(compressed) < 0.75 * len(zstandard.compress(text.encode()))
