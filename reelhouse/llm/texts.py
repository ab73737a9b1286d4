"""Utilities for processing batches of text as flat NumPy arrays. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACE = 0x20


def chunks(values: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each, never splitting a text. Non-string arrays get a single slice."""
    if not (pa.types.is_string(values.type) or pa.types.is_large_string(values.type)):
        return iter([slice(0, len(values))])
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def as_bytes(texts: pa.Array) -> pa.Array:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, appending ``terminator`` to each, and return the byte array and text offsets."""
    empty, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    _, offsets_buffer, data = pc.binary_join_element_wise(
        as_bytes(texts), empty, separator
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the slices of ``data`` delimited by ``offsets``, returning the indices and the dictionary."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values using Fibonacci hashing."""
    hashes = values.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The ranges passed to ``combine`` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` integers."""
    return sliding_reduce(
        fibonacci_hash(values), width, lambda left, right: fibonacci_hash(left) + right
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    ``data[bounds[i]:bounds[i + 1]]`` holds word ``i`` and a trailing space. Text ``j`` contains the words from
    ``text_bounds[j]`` up to, but not including, ``text_bounds[j + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, byte_offsets = flatten_to_bytes(texts, b" ")
        is_whitespace = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
        word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
        normalised = data.copy()
        keep_mask = ~is_whitespace
        normalised[word_ends], keep_mask[word_ends] = SPACE, True
        normalised = normalised[keep_mask]
        return cls(
            normalised,
            np.append(0, np.flatnonzero(normalised == SPACE) + 1),
            np.searchsorted(word_ends, byte_offsets),
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the word ids and the vocabulary they index."""
        return dictionary_encode_slices(self.data, self.bounds)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


def map_characters(
    texts: pa.Array, translate: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mapped characters and the text offsets, calling ``translate`` once per distinct character."""
    strings = decode_texts(texts)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), np.uint32)
    lookup_table[distinct_code_points] = [
        translate(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points), lengths_to_offsets(
        [len(string) for string in strings]
    )
