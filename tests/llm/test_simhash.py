"""Tests for SimHash fingerprints and clustering, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from reelhouse.llm.simhash import (
    _bucket_fingerprints,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def brute_force_component_ids(fingerprints, max_distance):
    """Map each key in the fingerprint dictionary to the minimum key in its connected component."""
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def generate_clustered_fingerprints(
    seed, num_clusters, cluster_size, max_flips, bits=range(64)
):
    rng = random.Random(seed)
    return {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
        )
        for centre in [rng.getrandbits(64) for _ in range(num_clusters)]
        for _ in range(cluster_size)
    }


def test_fingerprints_and_groups_match_brute_force(spark):
    originals = [generate_text(seed, 700) for seed in range(12)]
    texts = [
        *originals,
        *(text.upper() for text in originals[:3]),
        *(text + " more" for text in originals),
    ]
    texts += [*EDGE_CASE_TEXTS, "two words", "a b c d", generate_text("long", 40_000)]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    expected = brute_force_component_ids(fingerprints, 3)
    assert len(set(expected.values())) < len(set(fingerprints.values())) < len(texts)
    actual = collect_by_doc_id(
        near_duplicate_groups(create_documents_df(spark, enumerate(texts))),
        "fingerprint",
        "component_id",
    )
    assert actual == {
        doc_id: (fingerprints[doc_id], expected[doc_id]) for doc_id in fingerprints
    }


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_clusters_all_pairs_within_hamming_distance(spark, max_distance):
    fingerprints = generate_clustered_fingerprints(
        max_distance, 150, 3, max_distance + 1
    )
    clusters_df = cluster_fingerprints(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint"),
        max_distance,
    )
    assert dict(clusters_df.collect()) == brute_force_component_ids(
        {fp: fp for fp in fingerprints}, max_distance
    )


def test_splits_oversized_buckets_without_losing_matches(spark, like_a_cluster):
    fingerprints = generate_clustered_fingerprints(0, 1, 500, 9, bits=range(40, 64))
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    bucket_sizes_df = (
        _bucket_fingerprints(fingerprints_df, 3, 64)
        .distinct()
        .groupBy("mask", "key")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 64
    expected = brute_force_component_ids({fp: fp for fp in fingerprints}, 3)
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert (
        dict(cluster_fingerprints(fingerprints_df, 3, cell_size=64).collect())
        == expected
    )


def test_keeps_one_row_per_group_regardless_of_ids_and_column_names(spark):
    first_text, second_text, third_text = (generate_text(seed, 50) for seed in range(3))
    docs_df = create_documents_df(
        spark,
        [
            (5, first_text, "a", 1),
            (2, first_text, "b", 2),
            (2, first_text, "b", 2),
            (None, first_text, "c", 3),
            (None, second_text, "d", 4),
            (None, second_text, "d", 4),
            (5, third_text, "e", 5),
            (8, None, "f", 6),
            (9, "", "g", 7),
        ],
        "fingerprint string, doc int",
    )
    assert rows(drop_near_duplicates(docs_df)) == [
        (None, second_text, "d", 4),
        (2, first_text, "b", 2),
        (5, third_text, "e", 5),
        (8, None, "f", 6),
    ]
