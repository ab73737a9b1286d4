"""Round-trip tests for binary training shards."""

import base64
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from reelhouse.llm.feistel import Permutation
from reelhouse.llm.tokens import Tokeniser, Vocabulary
from reelhouse.llm.training_order import materialise, read_layout, read_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert np.array_equal(np.sort(slots), np.arange(size))
    assert np.array_equal(permutation.backward(slots), np.arange(size))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    order_a, order_b = (Permutation(len(indices), key).forward(indices) for key in "ab")
    for left, right in [
        (order_a, order_b),
        (order_a, indices),
        (order_a[1:], order_a[:-1]),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03
    large_permutation = Permutation(10**15, "a")
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )


def test_batch_encoding_matches_per_text_encoding(vocabulary):
    tokeniser = Tokeniser(vocabulary)
    encoding = vocabulary.encoding()
    end_of_text_id = vocabulary.end_of_text()

    @settings(max_examples=300)
    @given(
        st.lists(
            st.none() | st.text("ab1 \n\t's.é\u00a0\u2003😀\x00", max_size=30),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = tokeniser.encode(pa.array(texts, pa.string()))
        expected = [
            [*encoding.encode_ordinary(text or ""), end_of_text_id] for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("unit", [" ", "\n\u2003", "x", "7", "!\x1c"])
def test_runs_over_one_million_characters_round_trip(vocabulary, unit):
    text = f"before {unit * 1_100_000} after"
    token_ids, _ = Tokeniser(vocabulary).encode(pa.array([text]))
    assert vocabulary.encoding().decode(token_ids[:-1].tolist()) == text


def test_texts_round_trip_through_shards(spark, vocabulary, tmp_path):
    texts = [
        *(generate_text(seed, seed * 3, "cc") for seed in range(40)),
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text("long", 2000) * 120,
    ]
    records = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    output_dir = str(tmp_path / "a folder %20")
    docs_df = create_documents_df(spark, records).selectExpr(
        "*", "1 AS slot", "2 AS ids"
    )
    index = (
        materialise(
            docs_df,
            output_dir,
            vocabulary,
            "key",
            sequence_length=500,
            shard_sequences=300,
        )
        .orderBy("slot")
        .collect()
    )

    layout = read_layout(output_dir)
    sequences = np.array(list(read_sequences(output_dir)))
    assert (
        [row.slot for row in index]
        == list(range(layout.sequences))
        != [row.sequence for row in index]
    )
    assert [row.crc32 for row in index] == [
        zlib.crc32(sequence) for sequence in sequences
    ]
    assert sum(row.n_tokens for row in index) == layout.tokens
    token_stream = sequences[np.argsort([row.sequence for row in index])].ravel()
    assert (token_stream[layout.tokens - 1 :] == layout.end_of_text).all()
    doc_spans = (
        spark.read.parquet(f"{output_dir}/documents").orderBy("first_token").collect()
    )
    encoding = vocabulary.encoding()
    decoded = [
        (doc_id, encoding.decode(token_stream[start : start + count - 1].tolist()))
        for doc_id, start, count in doc_spans
    ]
    assert decoded == [(doc_id, text or "") for doc_id, text in records]

    for resume_offset in (299, 300, 451, layout.sequences):
        assert np.array_equal(
            np.array(list(read_sequences(output_dir, resume_offset))).reshape(-1, 500),
            sequences[resume_offset:],
        )
    with pytest.raises(AnalysisException):
        materialise(docs_df, output_dir, vocabulary, "another key")


def test_shards_are_independent_of_partitioning_and_support_32_bit_token_ids(
    spark, tmp_path
):
    large_id_vocabulary = Vocabulary(
        b"\n".join(
            base64.b64encode(bytes([byte])) + b" %d" % (byte + 70_000)
            for byte in range(256)
        )
    )

    def write_and_read_shards(num_partitions):
        docs_df = spark.range(0, 200, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "string(id * id) AS text"
        )
        materialise(
            docs_df,
            str(tmp_path / str(num_partitions)),
            large_id_vocabulary,
            "key",
            sequence_length=16,
            shard_sequences=20,
        )
        return [
            path.read_bytes()
            for path in sorted((tmp_path / str(num_partitions)).glob("*.bin"))
        ]

    shards = write_and_read_shards(1)
    assert shards == write_and_read_shards(5)
    assert {len(shard) for shard in shards[:-1]} == {20 * 16 * 4}
