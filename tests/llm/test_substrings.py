"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import random

import pytest

from reelhouse.llm import substrings
from reelhouse.llm.substrings import remove_repeated_passages
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)


def brute_force_remove_substrings(texts_by_id, window):
    seen, result = set(), {}
    for doc_id, text in sorted(texts_by_id.items()):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id] = deduplicated.decode(), len(words), len(removed_positions)
    return result


def assert_matches_brute_force(spark, texts, window, **options):
    doc_ids = random.Random(0).sample(range(-5000, 5000), len(texts))
    result_df = remove_repeated_passages(
        create_documents_df(spark, zip(doc_ids, texts)), window, **options
    )
    assert collect_by_doc_id(
        result_df, "text", "n_words", "n_removed"
    ) == brute_force_remove_substrings(dict(zip(doc_ids, texts)), window)


@pytest.mark.parametrize("window", [1, 5, 20])
def test_matches_brute_force(spark, like_a_cluster, window):
    rng = random.Random(window)
    shared_words = generate_text("shared", 300).split()
    texts = [
        " ".join(
            [
                generate_text(seed, rng.randrange(30)),
                *shared_words[rng.randrange(200) :][: rng.randrange(15, 90)],
                generate_text(-seed, 9),
            ]
        )
        for seed in range(60)
    ]
    texts += [
        " ".join(rng.choices("ab", k=3000)),
        "again " * 500,
        "tick tock " * 90,
        *texts[:5],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, window, bucket_bytes=2000)


def test_processes_multi_megabyte_text_without_truncation(spark):
    suffix = generate_text("ending", 25)
    assert_matches_brute_force(
        spark, [f"{suffix} {generate_text('middle', 2000) * 400} {suffix}", suffix], 20
    )


def test_handles_skew_from_phrase_in_every_document(spark):
    texts = [
        f"{generate_text(seed, 4)} all rights are reserved here {generate_text(-seed - 1, 4)}"
        for seed in range(1500)
    ]
    assert (
        len(
            substrings._find_skewed_minimisers(
                create_documents_df(spark, enumerate(texts)), 6, buckets=12
            )
        )
        > 0
    )
    assert_matches_brute_force(spark, texts, 6)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a b  c", "x", 0),
            (1, "a b  c", "x", 0),
            (None, "a b c", "y", 0),
            (2, "z a b c", "z", 0),
            (3, None, None, 0),
        ],
        "start string, n_words int",
    )
    assert rows(
        remove_repeated_passages(docs_df, 3),
        "doc_id",
        "start",
        "text",
        "n_words",
        "n_removed",
    ) == [
        (None, "y", "a b c", 3, 0),
        (1, "x", "a b c", 3, 0),
        (1, "x", "a b c", 3, 0),
        (2, "z", "z", 4, 3),
        (3, None, "", 0, 0),
    ]
