"""Variable-length word codes that keep strings compact even when they are shuffled individually.

Each word has a unique code, so encoded words can be compared without decoding. Codes are self-delimiting: the last
byte, and no other, is at most 0x20 (space). No code contains a line feed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise, product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import SPACE, Words, flatten_to_bytes

# A space terminates a literal word. A tab terminates a word that is hex-encoded because it has a control character.
_LAST_BYTES = bytes(byte for byte in range(SPACE) if byte not in b"\t\n")
_LEADING_BYTES = bytes(range(SPACE + 1, 256))
_CONTROL_BYTE_PATTERN = re.compile(rb"[\x00-\x1f]")

_MAX_COMMON_WORD_LENGTH = 32
_DICTIONARY_BYTES = 128 << 10
_EXAMPLES, _EXAMPLE_CHARACTERS = 16_000, 200


def _generate_codes() -> Iterator[bytes]:
    for prefix_length in count():
        yield from map(bytes, product(*[_LEADING_BYTES] * prefix_length, _LAST_BYTES))


def _encode_literal(word: bytes) -> bytes:
    return word.hex().encode() + b"\t" if _CONTROL_BYTE_PATTERN.search(word) else word


def _most_frequent_words(docs: DataFrame, max_words: int) -> pa.Array:
    words = docs.select(
        F.explode(F.split("text", r"[\x20\x09-\x0D]+").cast("array<binary>")).alias(
            "word"
        )
    )
    counts = (
        words.filter(F.length("word").between(1, _MAX_COMMON_WORD_LENGTH))
        .groupBy("word")
        .count()
    )
    return (
        counts.orderBy(F.desc("count"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .combine_chunks()
    )


def _sample_dictionary_examples(docs: DataFrame) -> pa.Array:
    snippets = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_EXAMPLE_CHARACTERS}}}"), 0
    ).cast("array<binary>")
    shuffled = docs.select("doc_id", F.explode(snippets).alias("piece")).orderBy(
        F.xxhash64("doc_id", "piece")
    )
    return shuffled.limit(_EXAMPLES).toArrow()["piece"].combine_chunks()


@dataclass(frozen=True)
class Codebook:
    """Encodes the first 30 ``common_words`` in one byte, the next 6,690 in two, and so on. Other words are literals.

    With the zstd ``dictionary``, a single encoded string compresses almost as well as a batch of them.
    """

    common_words: pa.Array
    dictionary: bytes = b""

    @classmethod
    def learn(cls, docs: DataFrame, most_words: int = 1 << 17) -> Codebook:
        """Train a codebook on ``docs``. It can encode any other text too, and is under 5 MB by default."""
        common_words = _most_frequent_words(docs, most_words)
        examples = Words.of(_sample_dictionary_examples(docs))
        codes, offsets = cls(common_words).encode(*examples.numbered())
        strings = [
            codes[start:end].tobytes()
            for start, end in pairwise(offsets[examples.text_bounds])
        ]
        try:
            return cls(
                common_words,
                zstandard.train_dictionary(
                    _DICTIONARY_BYTES, strings, k=64, d=6
                ).as_bytes(),
            )
        except zstandard.ZstdError:
            # Not enough text to train a zstd dictionary.
            return cls(common_words)

    @cached_property
    def _codes(self) -> dict[bytes, bytes]:
        return {
            word + b" ": code
            for word, code in zip(self.common_words.to_pylist(), _generate_codes())
        }

    def encode(
        self, word_ids: np.ndarray, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the output of :meth:`Words.numbered`, returning the concatenated codes and their offsets."""
        lookup_code = self._codes.get
        codes = [
            lookup_code(word) or _encode_literal(word)
            for word in vocabulary.to_numpy(zero_copy_only=False)
        ]
        return flatten_to_bytes(pa.array(codes, pa.large_binary()).take(word_ids))

    def packer(self) -> zstandard.ZstdCompressor:
        """Return a zstd compressor for encoded strings, configured for minimal frame headers."""
        params = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_dict_id=False
        )
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            compression_params=params,
        )

    def unpacker(self) -> zstandard.ZstdDecompressor:
        """Return the decompressor that matches :meth:`packer`."""
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )


def split_encoded_words(strings: pa.Array) -> Words:
    """Split encoded strings into words without decoding them."""
    data, string_offsets = flatten_to_bytes(strings)
    word_offsets = np.append(0, np.flatnonzero(data <= SPACE) + 1)
    return Words(data, word_offsets, np.searchsorted(word_offsets, string_offsets))
