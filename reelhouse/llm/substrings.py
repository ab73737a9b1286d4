"""Exact substring deduplication using super-k-mer partitioning.

A *window* is a fixed number of consecutive words, and its *minimiser* is the lowest hash of its word n-grams.
Identical windows have the same minimiser, so it serves as the bucket key. Adjacent windows usually share a minimiser
and are merged into one string, a *super-k-mer*, so each word is shuffled about three times instead of once per
window. Frequent words are encoded in one to three bytes. Windows within a bucket are sorted and compared by their
words, so hash collisions cannot cause false matches.

Two optimisations limit bucket size. Super-k-mers are deduplicated before and after the shuffle, keeping the earliest
occurrence. Windows with a skewed minimiser are shuffled individually and bucketed by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import temp_column_name, uniform, with_arrow_columns
from reelhouse.llm.texts import (
    Words,
    as_bytes,
    chunks,
    concat_ranges,
    run_starts,
    fibonacci_hash,
    sliding_reduce,
    sliding_hashes,
)
from reelhouse.llm.word_codes import Codebook, split_encoded_words
from reelhouse.operators.joins import lookup_join
from reelhouse.storage import stage, temporary_staging

MINIMISER_WORDS = 4
# Maximum windows per super-k-mer. A long run of one word splits into identical super-k-mers that deduplicate to one.
_MAX_WINDOWS = 64
_PACKED_BYTES = 4 << 20
# The fraction of documents sampled to estimate skew, the maximum number of skewed minimisers sent to tasks, and the
# maximum size of the codebook training sample. These affect only shuffle performance, never the result.
_SKEW_SAMPLE_FRACTION = 0.02
_MAX_COMMON_WORDS = 1 << 20
_CODEBOOK_SAMPLE_BYTES = 32 << 20


@dataclass(frozen=True)
class _SuperKmers:
    """Encoded word strings and their locations. Each row of ``places`` is (doc_id, first word index, word count).

    An empty string marks a known duplicate of an earlier super-k-mer.
    """

    places: np.ndarray
    strings: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> _SuperKmers:
        return _SuperKmers(self.places[rows], self.strings[rows])

    @classmethod
    def concatenate(cls, parts: Sequence[_SuperKmers]) -> _SuperKmers:
        return cls(
            np.concatenate([part.places for part in parts]),
            np.concatenate([part.strings for part in parts]),
        )

    def reduced(self) -> _SuperKmers:
        """Keep the earliest occurrence of each string and replace later occurrences with empty strings."""
        codes = (
            pa.array(self.strings, pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first, is_repeat = _mark_first_and_repeats(
            codes, self.places[:, 0], self.places[:, 1]
        )
        return _SuperKmers(self.places, np.where(is_repeat, b"", self.strings))[
            is_first | is_repeat | (self.strings == b"")
        ]

    def pack(
        self, offsets: Sequence[int], compressor: zstandard.ZstdCompressor
    ) -> Iterator[tuple[bytes, bytes]]:
        """Serialise each row range in ``offsets`` as its locations and its compressed, newline-delimited strings.

        Byte positions that are zero in every location are omitted. A 24-bit mask records which ones are stored.
        """
        location_bytes = self.places.view(np.uint8)
        strings = self.strings.tolist()
        is_used = location_bytes.any(axis=0)
        mask = np.packbits(is_used).tobytes()
        compact_locations = location_bytes[:, is_used]
        for start, end in pairwise(offsets):
            yield mask + compact_locations[start:end].tobytes(), compressor.compress(
                b"\n".join(strings[start:end])
            )

    @classmethod
    def unpack(
        cls, decompressor: zstandard.ZstdDecompressor, locations: bytes, strings: bytes
    ) -> _SuperKmers:
        lines = decompressor.decompress(strings).split(b"\n")
        packed = np.frombuffer(locations, np.uint8)
        location_bytes = np.zeros((len(lines), 3 * 8), np.uint8)
        location_bytes[:, np.unpackbits(packed[:3]).view(bool)] = packed[3:].reshape(
            len(lines), -1
        )
        return cls(location_bytes.view(np.int64), np.array(lines, object))


def _mark_first_and_repeats(
    codes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one earliest row per code, and the rows that start strictly after that row."""
    order = np.lexsort((starts, doc_ids, codes))
    is_group_start = run_starts(codes[order])
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return earliest == np.arange(len(codes)), (doc_ids != doc_ids[earliest]) | (
        starts != starts[earliest]
    )


def _window_positions(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and the index of its first word in ``words``."""
    counts = np.maximum(np.diff(words.text_bounds) - window + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        words.text_bounds[:-1], counts
    )


def _word_hashes(word_ids: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )[word_ids]


def _minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    width = min(MINIMISER_WORDS, window)
    return sliding_reduce(
        sliding_hashes(hashes, width), window - width + 1, np.minimum
    ).view(np.int64)


def _find_skewed_minimisers(docs: DataFrame, window: int, buckets: int) -> np.ndarray:
    """Return the minimisers whose window count exceeds half the average bucket size."""

    def count_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                words = Words.of(batch["text"][chunk])
                minimisers = _minimisers(_word_hashes(*words.numbered()), window)[
                    _window_positions(words, window)[1]
                ]
                yield pa.record_batch(
                    list(np.unique(minimisers, return_counts=True)),
                    ["minimiser", "windows"],
                )

    partial_counts = docs.mapInArrow(
        count_minimisers, "minimiser bigint, windows bigint"
    )
    counts = stage(
        partial_counts.groupBy("minimiser").agg(F.sum("windows").alias("windows")),
        "minimisers",
    )
    skewed = counts.filter(
        F.col("windows")
        > (counts.agg(F.sum("windows")).first()[0] or 0) / (2 * buckets)
    )
    return (
        skewed.orderBy(F.desc("windows"), "minimiser")
        .limit(_MAX_COMMON_WORDS)
        .toArrow()["minimiser"]
        .to_numpy()
    )


def _build_super_kmers(
    docs: pa.RecordBatch, window: int, common: np.ndarray, codebook: Codebook
) -> tuple[_SuperKmers, np.ndarray]:
    """Return a batch's locally deduplicated super-k-mers and the bucket key of each."""
    words = Words.of(docs["text"])
    dictionary_encoded = words.numbered()
    hashes, (codes, offsets) = _word_hashes(*dictionary_encoded), codebook.encode(
        *dictionary_encoded
    )
    text_idx, word_idx = _window_positions(words, window)
    bucket_keys = _minimisers(hashes, window)[word_idx]
    run_offsets = np.flatnonzero(run_starts(text_idx, bucket_keys))
    run_lengths = np.diff(run_offsets, append=len(word_idx))
    is_skewed = np.repeat(np.isin(bucket_keys[run_offsets], common), run_lengths)
    if is_skewed.any():
        bucket_keys[is_skewed] = sliding_hashes(hashes, window).view(np.int64)[
            word_idx[is_skewed]
        ]
    kmer_starts = np.flatnonzero(
        is_skewed
        | (concat_ranges(np.zeros_like(run_offsets), run_lengths) % _MAX_WINDOWS == 0)
    )
    lengths = np.diff(kmer_starts, append=len(word_idx)) + window - 1
    text_idx, word_idx, data = (
        text_idx[kmer_starts],
        word_idx[kmer_starts],
        codes.tobytes(),
    )
    strings = [
        data[start:end]
        for start, end in zip(
            offsets[word_idx].tolist(), offsets[word_idx + lengths].tolist()
        )
    ]
    locations = np.column_stack(
        [
            docs["doc_id"].to_numpy()[text_idx],
            word_idx - words.text_bounds[text_idx],
            lengths,
        ]
    )
    kmers = _SuperKmers(locations, np.array(strings, object)).reduced()
    # Known duplicates need no further comparison, so bucket them by doc_id to avoid adding to skew.
    key_by_string = dict(zip(strings, bucket_keys[kmer_starts].tolist()))
    return kmers, np.fromiter(
        map(key_by_string.get, kmers.strings, kmers.places[:, 0].tolist()), np.int64
    )


def _pack_buckets(
    batches: Iterator[pa.RecordBatch],
    window: int,
    buckets: int,
    common: np.ndarray,
    codebook: Codebook,
) -> Iterator[pa.RecordBatch]:
    """Serialise super-k-mers into one row per bucket for every few megabytes of input text."""
    compressor = codebook.packer()
    for batch in batches:
        for chunk in chunks(batch["text"], _PACKED_BYTES):
            docs = batch[chunk]
            kmer_parts, key_parts = zip(
                *(
                    _build_super_kmers(docs[subchunk], window, common, codebook)
                    for subchunk in chunks(docs["text"])
                )
            )
            kmers = _SuperKmers.concatenate(kmer_parts)
            bucket_keys = np.concatenate(key_parts)
            if not len(bucket_keys):
                continue
            bucket_ids = (fibonacci_hash(bucket_keys) % np.uint64(buckets)).astype(
                np.int64
            )
            order = np.argsort(bucket_ids, kind="stable")
            bucket_starts = np.flatnonzero(run_starts(bucket_ids[order]))
            locations, strings = zip(
                *kmers[order].pack([*bucket_starts.tolist(), len(order)], compressor)
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[bucket_starts]],
                    "places": locations,
                    "strings": strings,
                }
            )


def _unpack_bucket(
    packed_rows: Iterable[tuple[int, bytes, bytes]],
    decompressor: zstandard.ZstdDecompressor,
) -> _SuperKmers:
    """Deserialise one bucket, deduplicating its strings whenever the number of rows read has doubled."""
    parts, rows_read, dedup_threshold = [], 0, 1 << 18
    for _, locations, strings in packed_rows:
        parts.append(_SuperKmers.unpack(decompressor, locations, strings))
        rows_read += len(parts[-1].places)
        if rows_read > dedup_threshold:
            parts = [_SuperKmers.concatenate(parts).reduced()]
            dedup_threshold = 2 * rows_read
    return _SuperKmers.concatenate(parts)


def _find_bucket_repeats(kmers: _SuperKmers, window: int) -> pa.RecordBatch:
    """Return the word spans covered by the repeated windows in one bucket."""
    words = split_encoded_words(pa.array(kmers.strings, pa.large_binary()))
    word_ids, _ = words.numbered()
    kmer_idx, word_idx = _window_positions(words, window)
    # A window with a unique hash cannot be a duplicate. Only the remaining candidates are sorted by their words.
    hashes = sliding_hashes(word_ids, window)[word_idx]
    order = np.argsort(hashes)
    repeated_hash_idx = np.flatnonzero(~run_starts(hashes[order]))
    is_candidate = np.zeros(len(word_idx), bool)
    is_candidate[order[repeated_hash_idx]] = is_candidate[
        order[repeated_hash_idx - 1]
    ] = True
    spans = [kmers.places[kmers.strings == b""]]
    if is_candidate.any():
        kmer_idx = kmer_idx[is_candidate]
        word_idx = word_idx[is_candidate]
        window_bytes = (
            sliding_window_view(word_ids, window)[word_idx]
            .view(f"V{window * word_ids.itemsize}")
            .ravel()
        )
        doc_ids = kmers.places[kmer_idx, 0]
        starts = kmers.places[kmer_idx, 1] + word_idx - words.text_bounds[kmer_idx]
        _, is_repeat = _mark_first_and_repeats(
            np.unique(window_bytes, return_inverse=True)[1], doc_ids, starts
        )
        doc_ids = doc_ids[is_repeat]
        starts = starts[is_repeat]
        run_offsets = np.flatnonzero(
            run_starts(doc_ids, starts - np.arange(len(starts)))
        )
        spans.append(
            np.column_stack(
                [
                    doc_ids[run_offsets],
                    starts[run_offsets],
                    np.diff(run_offsets, append=len(doc_ids)) + window - 1,
                ]
            )
        )
    doc_ids, starts, lengths = np.concatenate(spans).T
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": starts + lengths}
    )


def _process_buckets(
    batches: Iterator[pa.RecordBatch], window: int, codebook: Codebook
) -> Iterator[pa.RecordBatch]:
    decompressor = codebook.unpacker()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, packed_rows in groupby(rows, itemgetter(0)):
        yield _find_bucket_repeats(_unpack_bucket(packed_rows, decompressor), window)


def find_repeated_spans(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Return word spans (``doc_id``, ``start``, ``end``) covering exactly the windows with an earlier occurrence.

    An occurrence is earlier if it has a lower document id, or a lower position in the same document. Positions are
    zero-based, ``end`` is exclusive, and spans may overlap. One bucket is created per ``bucket_bytes`` of text, and
    each task holds one bucket in memory at a time.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(total_bytes // bucket_bytes, 4 * shuffle_partitions)
    with temporary_staging(docs.sparkSession):
        random_value = uniform(0, "doc_id")
        sample = stage(docs.filter(random_value < _SKEW_SAMPLE_FRACTION), "sample")
        skewed_minimisers = _find_skewed_minimisers(sample, window, buckets)
        codebook = Codebook.learn(
            sample.filter(random_value * total_bytes < _CODEBOOK_SAMPLE_BYTES)
        )
    pack_partition = partial(
        _pack_buckets,
        window=window,
        buckets=buckets,
        common=skewed_minimisers,
        codebook=codebook,
    )
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    packed = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, "bucket bigint, places binary, strings binary"
    )
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_process_buckets, window=window, codebook=codebook),
            "doc_id bigint, start bigint, end bigint",
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple[list, ...]:
    results = []
    for text, text_spans in zip(
        as_bytes(texts).to_pylist(), spans.to_numpy(zero_copy_only=False)
    ):
        words = text.split()
        remaining_words = []
        position = 0
        for start, end in (
            () if text_spans is None else text_spans.reshape(-1, 2).tolist()
        ):
            remaining_words += words[position:start]
            position = max(position, end)
        remaining_words += words[position:]
        results.append(
            (
                b" ".join(remaining_words).decode(errors="replace"),
                len(words),
                len(words) - len(remaining_words),
            )
        )
    return tuple(zip(*results))


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each ``text``, and add ``n_words`` and ``n_removed``.

    All rows are preserved, with their remaining words joined by single spaces; null text becomes empty. Duplicates
    are detected in the original input only. Rows that share an id are treated as one document: neither precedes the
    other, and the same word positions are removed from each. Rows with a null id are excluded from deduplication.
    """
    spans_column = temp_column_name("spans")
    spans = (
        find_repeated_spans(docs, window, bucket_bytes)
        .groupBy("doc_id")
        .agg(
            F.flatten(F.sort_array(F.collect_set(F.array("start", "end")))).alias(
                spans_column
            )
        )
    )
    docs_with_spans = lookup_join(docs, spans, ["doc_id"], "left")
    return with_arrow_columns(
        docs_with_spans,
        "text string, n_words bigint, n_removed bigint",
        _remove_spans,
        "text",
        spans_column,
    ).drop(spans_column)
