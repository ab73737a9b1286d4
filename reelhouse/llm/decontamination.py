"""Benchmark contamination detection using approximate string matching with a q-gram filter.

Texts are normalised to lowercase letters and digits, with each run of other characters collapsed to one space. A
*passage* starts at every offset of a benchmark item. By the q-gram lemma, if a passage of ``n`` characters occurs with
at most ``k`` edits, then at least ``n + 1 - q * (k + 1)`` of its q-grams occur unchanged, on at most ``k + 1`` adjacent
diagonals. Each item's q-grams are indexed once, hits are counted in a sliding window over overlapping diagonal bands,
and only passages that reach this threshold are aligned. The filter has no false negatives.

Each task scans its own documents against the index of a size-bounded block of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.llm.columns import temp_column_name, with_arrow_columns
from reelhouse.llm.texts import (
    SPACE,
    lengths_to_offsets,
    map_characters,
    chunks,
    decode_texts,
    concat_ranges,
    run_starts,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.storage import stage

LEAKS_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, passages: bigint, edits: bigint>>"

# A q-gram is read as one 64-bit word, with one byte per character.
_MAX_QGRAM_LENGTH = 8
_HITS_AT_ONCE = 1 << 18
_BAND_BATCH_SIZE = 2048
_SHARD_BYTES = 4 << 20
# A "place" is a packed integer: a band's first diagonal in the high bits, and a position in the items in the low 32.
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class LeakRule:
    """Match criteria for a leak: ``passage_length`` characters of an item, within ``error_rate`` edits per character.

    Shorter items must match in full. Items below ``min_length`` are ignored because they also occur in clean text.
    """

    passage_length: int = 64
    error_rate: float = 0.1
    min_length: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 <= self.error_rate <= 0.3
            or not 1 <= self.min_length <= self.passage_length
        ):
            raise ValueError(
                "error_rate must be from 0 to 0.3, and min_length from 1 to passage_length"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)


@dataclass(frozen=True)
class _NormalisedTexts:
    """Normalised texts concatenated into one array, with enough zero padding that no alignment spans two texts.

    Text ``i`` is ``codes[starts[i]:ends[i]]``; ``origin`` maps each character to its offset in the original text.
    """

    codes: np.ndarray
    origin: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, gap: int) -> _NormalisedTexts:
        codes, bounds = map_characters(
            texts, lambda char: ord(char.lower()[0]) if char.isalnum() else SPACE
        )
        is_alnum = codes != SPACE
        keep_mask = is_alnum.copy()
        keep_mask[1:] |= is_alnum[:-1]
        padding = np.zeros(gap, np.int32)
        parts, origins = [padding], [padding]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            text = codes[start:end].view(np.int32)
            indices = np.flatnonzero(keep_mask[start:end]).astype(np.int32)
            if len(indices):
                indices = indices[
                    int(text[indices[0]] == SPACE) : len(indices)
                    - int(text[indices[-1]] == SPACE)
                ]
            parts += [text.take(indices), padding]
            origins += [indices, padding]
        offsets = lengths_to_offsets([len(part) for part in parts])
        return cls(
            np.concatenate(parts),
            np.concatenate(origins),
            offsets[1:-1:2],
            offsets[2:-1:2],
        )


class _QGramIndex:
    """Inverted index of q-gram positions in benchmark items. Hash collisions can add hits but never drop one.

    A passage is identified by its start position in ``codes``.
    """

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        q: int,
        rule: LeakRule,
    ):
        self.codes = codes
        self.starts = starts
        self.ends = ends
        self.q = q
        self.lengths = np.minimum(ends - starts, rule.passage_length)
        self.budgets = rule.budget(self.lengths)
        self.needed = self.lengths + 1 - q * (self.budgets + 1)
        self.longest, self.slack = int(self.lengths.max()), int(self.budgets.max())
        # A band is two adjacent strips of diagonals, each wider than the maximum drift of an alignment.
        self.strip = 1 << self.slack.bit_length()

        positions = concat_ranges(starts, ends - starts - q + 1)
        self.slot_bits = min(len(positions).bit_length() + 2, 22)
        slots = self._slots(codes)[positions]
        self.counts = np.bincount(slots, minlength=1 << self.slot_bits).astype(np.int32)
        self.firsts = lengths_to_offsets(self.counts).astype(np.int32)
        # Adding a text position to the high 32 bits gives the diagonal, offset by ``len(codes)`` to keep it positive.
        self.postings = (((len(codes) - positions) << 32) + positions)[
            np.argsort(slots)
        ]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        low_bytes = np.concatenate(
            [codes.astype(np.uint8), np.zeros(_MAX_QGRAM_LENGTH, np.uint8)]
        )
        qgrams = np.ndarray(len(codes), "<u8", low_bytes, strides=(1,)) & np.uint64(
            (1 << 8 * self.q) - 1
        )
        qgrams *= np.uint64(0x9E3779B97F4A7C15)
        qgrams >>= np.uint64(64 - self.slot_bits)
        return qgrams.view(np.int64)

    def _items(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places & _POSITION_MASK, "right") - 1

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of q-gram hits as sorted places. Each hit is emitted for both bands that contain it."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.counts.take(slots) > 0)
        slots = slots.take(positions)
        counts = self.counts.take(slots)
        posting_starts = self.firsts.take(slots)
        hit_offsets = lengths_to_offsets(counts)
        start = 0
        while start < len(positions):
            stop = min(
                np.searchsorted(hit_offsets, hit_offsets[start] + _HITS_AT_ONCE),
                len(positions),
            )
            # Overlap batches by a passage length so that no match is split across a batch boundary.
            batch = slice(
                start,
                np.searchsorted(
                    positions, positions[stop - 1] + self.longest + self.slack
                ),
            )
            hits = self.postings.take(
                concat_ranges(posting_starts[batch], counts[batch])
            )
            hits += np.repeat(positions[batch] << 32, counts[batch])
            band_offset_mask = (2 * self.strip - 1) << 32
            for shift in (0, self.strip << 32):
                yield np.sort(((hits + shift) & ~band_offset_mask) - shift)
            start = stop

    def _candidates(self, hits: np.ndarray) -> np.ndarray:
        """Return the sorted start places of passages whose ``hits`` within a band reach the q-gram threshold."""
        window_ends = hits[self.needed.min() - 1 :]
        first = np.flatnonzero(
            window_ends - hits[: len(window_ends)] <= self.longest - self.q
        )
        item = self._items(hits[first])
        last = first + self.needed[item] - 1
        first, last, item = (column[last < len(hits)] for column in (first, last, item))
        # Passages that contain every hit from ``first`` to ``last`` start in the range [low, high].
        band = hits[first] & ~_POSITION_MASK
        low = np.maximum(
            hits[last] + self.q - self.lengths[item], band + self.starts[item]
        )
        high = np.minimum(hits[first], band + self.ends[item] - self.lengths[item])
        low, high = low[low <= high], high[low <= high]
        low[1:] = np.maximum(low[1:], high[:-1] + 1)
        return concat_ranges(low, high - low + 1)

    def _align(
        self, codes: np.ndarray, places: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the best banded alignment of ``lengths`` characters from each place, as rows of (edits, start, end)."""
        width = self.slack + 2 * self.strip
        alignments = np.empty((len(places), 3), np.int64)
        # Costs are encoded as ``width`` per edit plus the alignment's starting diagonal.
        edit_cost = np.min_scalar_type((self.longest + width) * width).type(width)
        for batch_start in range(0, len(places), _BAND_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
            position = places[batch] & _POSITION_MASK
            length = lengths[batch]
            min_start = position + (places[batch] >> 32) - len(self.codes) - self.slack
            patterns = self.codes.take(
                position + np.arange(length.max())[:, None], mode="clip"
            )
            region = codes.take(
                min_start + np.arange(len(patterns) + width)[:, None], mode="clip"
            )
            costs = np.tile(
                np.arange(width, dtype=edit_cost.dtype)[:, None], len(length)
            )
            final_costs = np.empty_like(costs)
            for row, pattern_chars in enumerate(patterns):
                prev_costs = costs
                costs = costs + (region[row : row + width] != pattern_chars) * edit_cost
                np.minimum(costs[:-1], prev_costs[1:] + edit_cost, out=costs[:-1])
                for insertions in (1 << bit for bit in range(self.slack.bit_length())):
                    np.minimum(
                        costs[insertions:],
                        costs[:-insertions] + insertions * edit_cost,
                        out=costs[insertions:],
                    )
                completed = np.flatnonzero(length == row + 1)
                final_costs[:, completed] = costs[:, completed]
            edits, start_diag = np.divmod(
                final_costs.min(axis=0).astype(np.int64), width
            )
            alignments[batch] = np.column_stack(
                [
                    edits,
                    min_start + start_diag,
                    min_start + final_costs.argmin(axis=0) + length,
                ]
            )
        return alignments

    def matches(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield verified passage matches as rows of (passage, edits, start, end)."""
        for hits in self._hits(codes):
            places = self._candidates(hits)
            item = self._items(places)
            lengths = self.lengths[item]
            max_edits = self.budgets[item]
            # Prune adjacent passages as a group: their shared substring's edit distance is a lower bound for each.
            first = np.flatnonzero(
                run_starts(
                    item,
                    places >> 32,
                    (places & _POSITION_MASK) // (self.longest // 4 + 1),
                )
            )
            group_sizes = np.diff(first, append=len(places))
            last_places = places[first + group_sizes - 1]
            overlap_alignments = self._align(
                codes, last_places, lengths[first] - (last_places - places[first])
            )
            viable = np.repeat(overlap_alignments[:, 0], group_sizes) <= max_edits
            alignments = self._align(codes, places[viable], lengths[viable])
            yield np.column_stack([places[viable] & _POSITION_MASK, alignments])[
                alignments[:, 0] <= max_edits[viable]
            ]


def _select_best_matches(match_batches: list[np.ndarray]) -> np.ndarray:
    """Sort rows of (doc, passage, edits, start, end) and keep the first (fewest edits) per document and passage."""
    rows = np.concatenate(match_batches)
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[run_starts(rows[:, 0], rows[:, 1])]


class _BenchmarkBlock:
    """A block of benchmark items, each indexed with the largest q that the q-gram lemma allows for its passages."""

    def __init__(self, items: Sequence[tuple[int | None, str]], rule: LeakRule):
        self.item_ids = [item_id for item_id, _ in items]
        self.gap = int(rule.budget(rule.passage_length)) + 1
        texts = _NormalisedTexts.of(
            pa.array([text for _, text in items], pa.large_string()), self.gap
        )
        self.starts, lengths = texts.starts, np.minimum(
            texts.ends - texts.starts, rule.passage_length
        )
        starts, ends, lengths = (
            column[lengths >= rule.min_length]
            for column in (texts.starts, texts.ends, lengths)
        )
        item_q = np.minimum(lengths // (rule.budget(lengths) + 1), _MAX_QGRAM_LENGTH)
        self.indexes = [
            _QGramIndex(texts.codes, starts[item_q == q], ends[item_q == q], q, rule)
            for q in np.unique(item_q).tolist()
        ]

    def leaks(self, texts: pa.Array) -> list:
        """Return a single output column with the list of matched benchmark items for each text."""
        docs = _NormalisedTexts.of(texts, self.gap)
        match_batches = [np.empty((0, 5), np.int64)]
        num_buffered = 0
        for index in self.indexes:
            for rows in index.matches(docs.codes):
                doc = (
                    np.searchsorted(
                        docs.starts, (rows[:, 2] + rows[:, 3]) // 2, "right"
                    )
                    - 1
                )
                match_batches.append(np.column_stack([doc, rows]))
                num_buffered += len(rows)
                # Deduplicate periodically, since repetitive text matches the same passages many times.
                if num_buffered > max(len(match_batches[0]), _HITS_AT_ONCE):
                    match_batches = [_select_best_matches(match_batches)]
                    num_buffered = 0
        doc, passage, edits, start, end = _select_best_matches(match_batches).T
        item = np.searchsorted(self.starts, passage, "right") - 1
        start = docs.origin[np.maximum(start, docs.starts[doc])]
        end = docs.origin[np.minimum(end, docs.ends[doc]) - 1] + 1

        leaks = [[] for _ in range(len(texts))]
        group_starts = np.flatnonzero(run_starts(doc, item)).tolist()
        for first, stop in zip(group_starts, [*group_starts[1:], len(doc)]):
            span = start[first:stop].min(), end[first:stop].max()
            leaks[doc[first]].append(
                (
                    self.item_ids[item[first]],
                    *span,
                    stop - first,
                    edits[first:stop].min(),
                )
            )
        return [leaks]


def _find_leaks_by_block(
    docs: DataFrame, items: DataFrame, rule: LeakRule, num_blocks: int
) -> DataFrame:
    """Return ``digest`` and ``leaks`` for each distinct contaminated text. Blocks are indexed on the executors."""
    shard_bytes = _SHARD_BYTES

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in chunks(batch["text"], shard_bytes):
                rows = batch.take(np.arange(shard.start, shard.stop)).to_struct_array()
                yield pa.record_batch(
                    [pa.ListArray.from_arrays([0, len(rows)], rows)], ["docs"]
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block_id, block_items in zip(
                batch["docs"], batch["block"].to_pylist(), batch["items"]
            ):
                item_ids, item_texts = block_items.values.flatten()
                block = _BenchmarkBlock(
                    list(zip(item_ids.to_pylist(), decode_texts(item_texts))), rule
                )
                digests, texts = shard.values.flatten()
                for chunk in chunks(texts):
                    results = zip(
                        digests[chunk].to_pylist(), *block.leaks(texts[chunk])
                    )
                    rows = [
                        {"digest": digest, "block": block_id, "leaks": leaks}
                        for digest, leaks in results
                        if leaks
                    ]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = StructType.fromDDL(f"digest string, block bigint, leaks {LEAKS_TYPE}")
    arrow_schema = to_arrow_schema(schema)
    by_block = items.groupBy(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)).alias("block")
    )
    blocks = stage(
        by_block.agg(F.collect_set(F.struct("item_id", "text")).alias("items")),
        "items",
        huge_rows=True,
    )
    hashed_docs = docs.where("text <> ''").select(
        F.sha2("text", 256).alias("digest"), "text"
    )
    shards = hashed_docs.mapInArrow(
        pack_shards, "docs array<struct<digest: string, text: string>>"
    )
    # Both sides are read from storage, so neither is broadcast or shuffled once per row of the other.
    pairs = stage(shards, "shards", huge_rows=True).crossJoin(
        blocks.hint("shuffle_replicate_nl")
    )
    matches = pairs.mapInArrow(search_shards, schema).distinct()
    return stage(
        matches.groupBy("digest").agg(
            F.flatten(F.collect_list("leaks")).alias("leaks")
        ),
        "leaks",
    )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with one entry per ``benchmark`` item (``item_id``, ``text``) found in the document.

    Each entry has the number of matched ``passages``, the minimum ``edits`` among them, and the code point range
    [``start``, ``end``) covering the best match of each. Rows are evaluated independently, and null text has no
    leaks. Null and duplicate items are ignored.

    A benchmark of up to ``block_chars`` characters is sent to every task as one index, and the corpus is not shuffled.
    A larger one is not collected to the driver. Whole items are hash-partitioned into blocks of about that size, all
    (block, document shard) pairs are searched in parallel, and the matches are joined back on a digest of the text.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(
        "text <> ''"
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_chars <= block_chars:
        block = _BenchmarkBlock(list(dict.fromkeys(map(tuple, items.collect()))), rule)
        annotated = with_arrow_columns(docs, f"leaks {LEAKS_TYPE}", block.leaks, "text")
    else:
        leaks_col = temp_column_name("found")
        key_col = temp_column_name("digest")
        matches = _find_leaks_by_block(
            docs, items, rule, -(-total_chars // block_chars)
        ).toDF(key_col, leaks_col)
        joined = lookup_join(
            docs.drop("leaks").withColumn(key_col, F.sha2("text", 256)),
            matches,
            [key_col],
            "left",
        )
        annotated = joined.withColumn(
            "leaks", F.coalesce(leaks_col, F.array().cast(LEAKS_TYPE))
        ).drop(key_col, leaks_col)
    return annotated.withColumn("leaks", F.sort_array("leaks"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`with_leaks` finds a leak, leaving other rows unchanged."""
    annotated = with_leaks(
        docs.select("text", F.struct("*").alias("doc")), benchmark, rule
    )
    return annotated.where(F.size("leaks") == 0).select("doc.*")
