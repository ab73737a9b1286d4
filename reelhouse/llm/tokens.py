"""Byte-level BPE tokenisation using a published rank file."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from reelhouse.llm.texts import lengths_to_offsets, decode_texts

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern for the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder's regex engine overflows its stack on a match of about a million characters.
MAX_RUN_LENGTH = 100_000
# Whitespace and non-whitespace as the encoder defines them. Only Python treats U+001C to U+001F as whitespace.
_RUN_CHAR_CLASSES = (r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]")
_LONG_RUN_PATTERN = re.compile(
    "|".join(
        f"(?<!{char_class}){char_class}{{{MAX_RUN_LENGTH},}}"
        for char_class in _RUN_CHAR_CLASSES
    )
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file, one base64 token and its id per line. Sent to the executors with the job."""

    rank_file: bytes

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read the rank file at ``path``, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def end_of_text(self) -> int:
        """Return the end-of-text token id, which is the highest id in the rank file plus one."""
        return max(int(line.split()[-1]) for line in self.rank_file.splitlines()) + 1

    def dtype(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits, otherwise uint32."""
        return np.dtype("<u2" if self.end_of_text() < 1 << 16 else "<u4")


def _split_long_runs(text: str) -> list[str]:
    runs = _LONG_RUN_PATTERN.finditer(text) if len(text) > MAX_RUN_LENGTH else ()
    split_points = [
        offset
        for run in runs
        for offset in range(run.start() + MAX_RUN_LENGTH, run.end(), MAX_RUN_LENGTH)
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


class Tokeniser:
    """Encodes batches of texts. A literal ``<|endoftext|>`` in the input is treated as ordinary text.

    Words or whitespace runs longer than ``MAX_RUN_LENGTH`` characters are encoded in parts. The resulting ids still
    decode to the original text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encoding = vocabulary.encoding()
        self._dtype = vocabulary.dtype()
        self._end_of_text = np.array([self._encoding.eot_token], np.uint32)

    def _ids(self, text: str) -> np.ndarray:
        parts = (
            self._encoding.encode_to_numpy(part, disallowed_special=())
            for part in _split_long_runs(text)
        )
        return np.concatenate([*parts, self._end_of_text])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an end-of-text id after each text, and the text offsets."""
        encoded = [self._ids(text) for text in decode_texts(texts)]
        return np.concatenate(encoded, dtype=self._dtype), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )
