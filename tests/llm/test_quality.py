"""Tests for text features (against manually computed values) and boosted trees (by held-out accuracy)."""

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm.boosting import BoostingConfig
from reelhouse.llm.quality import (
    FEATURE_NAMES,
    extract_text_features,
    train_quality_model,
    with_quality_score,
)
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

# Corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:25] * 9,
)


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id bigint, quality int")


def test_extracts_expected_features_from_short_text():
    features = extract_text_features(pa.array([None, "Ab ab 7.\nAb ab 7.\n\n$", ""]))
    assert not features[[0, 2]].any()
    expected = {
        "characters": 20,
        "letter_share": 0.3,
        "capital_share": 0.1,
        "digit_share": 0.1,
        "symbol_share": 0.05,
        "words": 7,
        "word_length_mean": 13 / 7,
        "repeated_word_share": 3 / 7,
        "top_word_share": 1 / 7,
        "repeated_phrase_share": 1 / 5,
        "lines": 3,
        "repeated_line_share": 1 / 3,
    }
    assert {
        name: features[1, FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200)]
    batch_features = extract_text_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features,
        np.concatenate(
            [extract_text_features(pa.array([text], pa.string())) for text in texts]
        ),
    )


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)).astype(float)
    model = BoostingConfig(trees=30).fit(features[:2000], targets[:2000])
    predicted = model.probabilities(features[2000:])
    assert ((predicted > 0.5) == targets[2000:]).mean() > 0.97

    def predict_row(row):
        margin = model.prior
        for feature, threshold, leaves in zip(
            model.feature, model.threshold, model.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaves[node - len(feature)]
        return 1 / (1 + np.exp(-margin))

    assert predicted[:50] == pytest.approx(
        [predict_row(row) for row in features[2000:2050]]
    )


def test_model_trained_on_bounded_sample_classifies_held_out_documents(spark):
    texts = [generate_text(doc_id, 30 + doc_id % 90) for doc_id in range(600)]
    texts = [
        TEXT_CORRUPTIONS[doc_id % 3](text) if doc_id % 4 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)])
    model = train_quality_model(docs_df, labels_df, sample_rows=200)
    scores = collect_by_doc_id(with_quality_score(docs_df, model), "quality_score")
    assert (
        np.mean(
            [(scores[doc_id] > 0.5) == (doc_id % 4 > 0) for doc_id in range(400, 600)]
        )
        > 0.97
    )
    retrained_model = train_quality_model(
        docs_df.repartition(5), labels_df.repartition(2), sample_rows=200
    )
    assert np.array_equal(retrained_model.leaf_value, model.leaf_value)


def test_score_defaults_to_half_without_valid_labels(spark):
    docs_df = create_documents_df(
        spark,
        [
            (None, "x", "old"),
            *[(i // 2, text, "old") for i, text in enumerate(EDGE_CASE_TEXTS)],
        ],
        "quality_score string",
    )
    model = train_quality_model(
        docs_df, labels(spark, [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (99, 1)])
    )
    assert rows(with_quality_score(docs_df, model), "quality_score") == [(0.5,)] * 9
