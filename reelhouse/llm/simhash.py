"""Near-duplicate detection with 64-bit SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` (a *close pair*) match in at least ``8 - d`` of their eight bytes. The
index keeps a posting list per (position, byte), counts how many lists each pair shares, and verifies the pairs that
reach that minimum.

A single index over the whole corpus would have only 2,048 posting lists, and so quadratically many candidate pairs.
An index is therefore built per bucket, or *cell*: the fingerprints that match under a bit mask. The masks guarantee
that every close pair shares a bucket. Oversized buckets are split recursively, with the same guarantee, until none
exceeds a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import quoted
from reelhouse.llm.columns import temp_column_name, with_arrow_columns
from reelhouse.llm.texts import as_bytes, concat_ranges, run_starts
from reelhouse.operators.graph import connected_components
from reelhouse.operators.joins import lookup_join, union_all
from reelhouse.operators.ranking import top_k
from reelhouse.storage import stage

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 2048


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add each text's SimHash ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased first. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [_fingerprint(text, shingle_words) for text in as_bytes(texts).to_pylist()]
        ]

    return with_arrow_columns(docs, "fingerprint bigint", compute_fingerprints, "text")


def _initial_masks(max_distance: int) -> list[int]:
    """Return bit masks such that every close pair matches under at least one.

    This holds because one of the two 4-byte halves must contain at least half of the pair's matching bytes.
    """
    bytes_per_mask = (8 - max_distance + 1) // 2
    return [
        int.from_bytes(
            bytes(0xFF * (position in mask_positions) for position in range(8)),
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for mask_positions in combinations(half, bytes_per_mask)
    ]


def _refine_masks(varying_bits: Column, max_distance: int) -> Column:
    """Split a bucket's ``varying_bits`` round-robin into ``max_distance + 1`` bands and return a mask for each.

    A close pair can differ in at most ``max_distance`` bands, so it matches under at least one mask.
    """
    n_bands = max_distance + 1
    bits = F.filter(
        F.expr("transform(sequence(0, 63), i -> shiftleft(1L, i))"),
        lambda b: b.bitwiseAND(varying_bits) != 0,
    )

    def build_mask(band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % n_bands == band)
        return F.aggregate(
            band_bits,
            F.bitwise_not(varying_bits),
            lambda mask, bit: mask.bitwiseOR(bit),
        )

    return F.array(*map(build_mask, range(n_bands)))


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets (``mask``, ``key``) of 2 to ``cell_size`` members."""
    initial_masks = F.array(
        *[F.lit(mask).cast("bigint") for mask in _initial_masks(max_distance)]
    )
    assignments = fingerprints.select(
        "fingerprint", F.explode(initial_masks).alias("mask")
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    results = []
    while True:
        assignments = assignments.withColumn("key", F.expr("fingerprint & mask"))
        buckets = assignments.groupBy("mask", "key").agg(
            F.count("*").alias("members"), varying_bits.alias("varying")
        )
        refined_masks = F.when(
            F.col("members") > cell_size, _refine_masks(F.col("varying"), max_distance)
        )
        candidate_buckets = buckets.filter("members > 1").select(
            "mask", "key", refined_masks.alias("finer")
        )
        level = stage(
            lookup_join(assignments, candidate_buckets, ["mask", "key"]),
            "simhash-cells",
        )
        results.append(level.filter("finer IS NULL").drop("finer"))
        reassignments = level.select("fingerprint", F.explode("finer").alias("mask"))
        if reassignments.isEmpty():
            return union_all(results)
        assignments = reassignments.distinct()


def _find_close_pairs(
    members: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of close pairs per bucket, given complete buckets as (mask, key, fingerprint) rows."""
    mask, key, fingerprint = (np.ascontiguousarray(column) for column in members.T)
    n_rows = len(fingerprint)
    bucket_ids = np.cumsum(run_starts(mask, key))
    # Bytes fixed by the mask match across the whole bucket, so count them without indexing them. Cap them at one
    # below the required number of matches, otherwise a close pair might not share any posting list.
    is_fixed = mask.view(np.uint8).reshape(-1, 8) == 0xFF
    is_fixed &= is_fixed.cumsum(axis=1) < 8 - max_distance
    row, position = np.nonzero(~is_fixed)
    posting_list = (bucket_ids[row] * 8 + position) * 256 + fingerprint.view(
        np.uint8
    ).reshape(-1, 8)[row, position]
    order = np.argsort(posting_list, kind="stable")
    row = row[order]
    posting_list = posting_list[order]
    next_indices = np.arange(1, len(row) + 1)
    pair_counts = np.searchsorted(posting_list, posting_list, "right") - next_indices
    pairs, match_counts = np.unique(
        np.repeat(row, pair_counts) * n_rows
        + row[concat_ranges(next_indices, pair_counts)],
        return_counts=True,
    )
    left, right = np.divmod(pairs, n_rows)
    is_candidate = match_counts + is_fixed.sum(axis=1)[left] >= 8 - max_distance
    left = left[is_candidate]
    right = right[is_candidate]
    is_close = (
        np.bitwise_count((fingerprint[left] ^ fingerprint[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_close], right[is_close]


def _build_spanning_edges(members: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Reduce the close pairs to at most one edge per member, preserving their connected components."""
    left, right = _find_close_pairs(members, max_distance)
    root = np.arange(len(members))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    non_roots = np.flatnonzero(root != np.arange(len(members)))
    return pa.record_batch(
        {"src": members[non_roots, 2], "dst": members[root[non_roots], 2]}
    )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for a partition sorted by bucket, processing a few complete buckets at a time."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        members = np.column_stack(
            [batch[name].to_numpy() for name in ("mask", "key", "fingerprint")]
        )
        for start in range(0, len(members), _ROW_BATCH_SIZE):
            pending = np.concatenate(
                [pending, members[start : start + _ROW_BATCH_SIZE]]
            )
            last_bucket_start = np.flatnonzero(
                run_starts(pending[:, 0], pending[:, 1])
            )[-1]
            yield _build_spanning_edges(pending[:last_bucket_start], max_distance)
            pending = pending[last_bucket_start:]
    yield _build_spanning_edges(pending, max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 512
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``group``, the smallest fingerprint in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``cell_size`` limits how many fingerprints
    are indexed together and does not affect the result.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be between 0 and 7, or close pairs need not share a byte"
        )
    if cell_size < 2**max_distance:
        raise ValueError(
            "cell_size must be at least 2 ** max_distance, or a crowded cell may not be divisible"
        )
    distinct = stage(fingerprints.select("fingerprint").distinct(), "simhash-distinct")
    buckets = (
        _bucket_fingerprints(distinct, max_distance, cell_size)
        .repartition("mask", "key")
        .distinct()
    )
    edges = buckets.sortWithinPartitions("mask", "key", "fingerprint").mapInArrow(
        partial(_build_bucket_edges, max_distance=max_distance),
        "src bigint, dst bigint",
    )
    components = connected_components(
        distinct.toDF("node"), stage(edges.distinct(), "simhash-links")
    )
    return components.select(
        F.col("node").alias("fingerprint"), F.col("component").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in the group) for each input row.

    Null and blank texts have fingerprint zero and are clustered normally. Rows with a null id are also grouped;
    ``component_id`` is null only if every id in the group is null. Fingerprints are deduplicated before clustering.
    """
    fingerprints = stage(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint"),
        "simhash",
    )
    grouped = lookup_join(
        fingerprints, cluster_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`near_duplicate_groups`.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    key_col = temp_column_name("identity")
    # Cast to the staged type up front so the join below needs no cast and can reuse the ranking's shuffle.
    staged_type = "struct<last: boolean, doc_id: bigint, text_hash: bigint>"
    row_key = (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
        .cast(staged_type)
        .alias(key_col)
    )
    fingerprints = stage(
        with_fingerprints(docs.select(row_key, "text"), shingle_words).drop("text"),
        "simhash",
    )
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias(key_col))
    groups = cluster_fingerprints(fingerprints, max_distance)
    canonical_keys = (
        min_keys.join(groups, "fingerprint")
        .groupBy("group")
        .agg(F.min(key_col).alias(key_col))
    )

    metadata = F.struct(
        *[quoted(column) for column in docs.columns if column != "text"]
    )
    keyed_docs = docs.select(
        row_key,
        F.xxhash64(F.to_json(metadata)).alias("tie"),
        F.struct("*").alias("doc"),
    )
    return (
        top_k(keyed_docs, 1, ["tie"], by=[key_col])
        .join(canonical_keys, key_col, "left_semi")
        .select("doc.*")
    )
