"""Tests for benchmark leak detection, checked against brute-force alignment of every passage with every text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm import decontamination
from reelhouse.llm.decontamination import LeakRule, decontaminate, with_leaks
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)


def normalise_text(text):
    return " ".join(
        re.findall(r"[^\W_]+", "".join(char.lower()[0] for char in text or ""))
    )


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP table."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in passage:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (code_points != ord(char))),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def brute_force_leaks(text, items, rule):
    leaks = []
    for item_id, item in items:
        item, length = normalise_text(item), rule.passage_length
        last_start = max(len(item) - length, 0)
        passages = [item[start : start + length] for start in range(last_start + 1)]
        distances = [
            min_substring_edit_distance(passage, normalise_text(text))
            for passage in passages
        ]
        match_distances = [
            distance
            for distance in distances
            if distance <= int(len(passages[0]) * rule.error_rate + 1e-9)
        ]
        if match_distances and len(item) >= rule.min_length:
            leaks.append((item_id, len(match_distances), min(distances)))
    return leaks


def corrupt_text(text, num_edits, rng):
    """Apply ``num_edits`` random character deletions, substitutions or insertions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", "z" + text[position]])
            + text[position + 1 :]
        )
    return text


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(40, 0.25, 8), LeakRule(30, 0.0, 5)]
)
@pytest.mark.parametrize("hits_at_once", [40, 1 << 18])
def test_candidate_filter_has_no_false_negatives(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    items = [
        (item_id, generate_text(("item", item_id), num_words, "bb"))
        for item_id, num_words in enumerate([1, 3, 5, 8, 14, 30])
    ]
    texts = [None, "", "?!"]
    for seed in range(60):
        _, item = rng.choice(items)
        corrupted_item = corrupt_text(
            item, round(len(item) * rule.error_rate * rng.uniform(0.5, 1.5)), rng
        )
        texts.append(
            f"{generate_text(seed, rng.randrange(8), 'bb')} {corrupted_item} {generate_text(-seed, rng.randrange(8), 'bb')}"
        )
    (actual,) = decontamination._BenchmarkBlock(items, rule).leaks(pa.array(texts))
    expected = [brute_force_leaks(text, items, rule) for text in texts]
    assert 10 < sum(map(bool, expected)) < len(texts)
    assert [
        [
            (item_id, num_passages, num_edits)
            for item_id, _, _, num_passages, num_edits in leaks
        ]
        for leaks in actual
    ] == expected


@pytest.mark.parametrize("edits", [0, 6])
def test_detects_excerpt_at_every_item_offset(edits):
    rng = random.Random(2)
    item = normalise_text(generate_text("item", 50)).replace(" ", "")
    excerpts = [
        corrupt_text(item[start : start + 64], edits, rng)
        for start in range(len(item) - 63)
    ]
    texts = [f"0123456789 {excerpt} 9876543210" for excerpt in excerpts]
    (actual,) = decontamination._BenchmarkBlock([(1, item)], LeakRule()).leaks(
        pa.array(texts)
    )
    assert [len(leaks) for leaks in actual] == [1] * len(excerpts)
    assert max(min_edits for ((*_, min_edits),) in actual) <= edits


def test_passage_never_spans_two_items():
    items = [
        (item_id, normalise_text(generate_text(("item", item_id), 30)))
        for item_id in range(2)
    ]
    (actual,) = decontamination._BenchmarkBlock(items, LeakRule()).leaks(
        pa.array([items[0][1][-40:], items[1][1][:40]])
    )
    assert actual == [[], []]


def test_match_never_spans_two_documents():
    item = generate_text("item", 12)
    (actual,) = decontamination._BenchmarkBlock([(1, item)], LeakRule()).leaks(
        pa.array([item[:30], item[30:]])
    )
    assert actual == [[], []]


def test_spans_index_original_text_regardless_of_block_count(spark):
    items = [
        (item_id, generate_text(("item", item_id), 40).rstrip(".,\n"))
        for item_id in range(3)
    ]
    reformatted_item = items[0][1].upper().replace(" ", " -- ")
    texts = [
        f"😀 é: {reformatted_item} … {items[2][1]}",
        generate_text("long", 3000) * 100 + " " + items[1][1],
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(
        spark, [*items, items[0], (7, None), (8, ""), (9, "a")]
    )
    single_block_df = with_leaks(docs_df, benchmark_df)
    leaks_by_doc = collect_by_doc_id(single_block_df, "leaks")
    assert "Exchange" not in get_physical_plan(single_block_df)
    assert {
        doc_id: [(leak.item_id, texts[doc_id][leak.start : leak.end]) for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
        if leaks
    } == {
        0: [(0, reformatted_item), items[2]],
        1: [items[1]],
    }
    assert (
        collect_by_doc_id(with_leaks(docs_df, benchmark_df, block_chars=500), "leaks")
        == leaks_by_doc
    )


def test_multi_block_benchmark_is_not_collected_to_driver(
    spark, monkeypatch, like_a_cluster
):
    items = [(item_id, generate_text(("item", item_id), 30)) for item_id in range(12)]
    texts = [
        f"{items[0][1]} {items[7][1]}",
        *[items[11][1]] * 3,
        generate_text("clean", 100),
        None,
        "",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(
        spark, [*items, items[7], (None, items[0][1]), (None, items[0][1].upper())]
    )
    expected = collect_by_doc_id(with_leaks(docs_df, benchmark_df), "leaks")
    item_ids = [
        [leak.item_id for leak in expected[doc_id]] for doc_id in range(len(texts))
    ]
    assert item_ids == [[None, None, 0, 7], [11], [11], [11], [], [], []]
    original_collect = type(benchmark_df).collect
    with monkeypatch.context() as patch:
        for action in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(benchmark_df),
                action,
                lambda *_: pytest.fail("Rows left the cluster"),
            )
        patch.setattr(
            type(benchmark_df), "first", lambda df: original_collect(df.limit(1))[0]
        )
        patch.setattr(decontamination, "_SHARD_BYTES", 300)
        result_df, empty_df = (
            with_leaks(corpus_df, benchmark_df, block_chars=400)
            for corpus_df in (docs_df, docs_df.limit(0))
        )
    assert collect_by_doc_id(result_df, "leaks") == expected
    assert empty_df.count() == 0


def test_preserves_uncontaminated_rows(spark):
    item = generate_text("item", 30)
    clean_text = generate_text("clean", 300)
    clean_rows = [
        (None, clean_text, "a"),
        (1, clean_text, "b"),
        (1, clean_text, "b"),
        (2, None, None),
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, (1, f"{clean_text} {item}", "c"), (None, item, "d")],
        "leaks string",
    )
    assert (
        rows(decontaminate(docs_df, create_benchmark_df(spark, [(None, item)])))
        == clean_rows
    )
    assert decontaminate(docs_df, create_benchmark_df(spark, [])).count() == 6
