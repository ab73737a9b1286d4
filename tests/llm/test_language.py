"""Tests for language identification, evaluated by held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from reelhouse.llm.language import (
    LanguageTrainingConfig,
    drop_unidentified,
    fit_temperature,
    train_language_model,
    with_language,
)
from tests.helpers import rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
FAST_TRAINING_CONFIG = LanguageTrainingConfig(steps=300)


def create_labelled_df(spark, doc_ids, num_words):
    return create_documents_df(
        spark,
        [
            (n, generate_text(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
            for n in doc_ids
        ],
        "lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_documents_df(
        spark,
        [
            (None, "kalo", "aa"),
            (900, None, "xx"),
            (901, "1 2", "yy"),
            (902, "abc", None),
        ],
        "lang string",
    )
    return train_language_model(
        create_labelled_df(spark, range(150), 60).union(invalid_df),
        FAST_TRAINING_CONFIG,
    )


def test_identifies_short_held_out_texts(spark, model):
    assert model.languages == tuple(LANGUAGES)
    predictions = with_language(
        create_labelled_df(spark, range(1000, 1300), 4), model
    ).collect()
    assert (
        np.mean([row.language == row.lang and not row.rejected for row in predictions])
        > 0.98
    )


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    text = generate_text(1, 2000, "aa") + " " + generate_text(2, 3000, "cc") * 80
    predictions = collect_by_doc_id(
        with_language(
            create_documents_df(spark, [(1, text), (2, text.upper())]), model
        ),
        "language",
        "language_score",
    )
    assert predictions[1] == predictions[2] and predictions[1][0] == "cc"


def test_rejects_non_alphabetic_texts_and_unseen_scripts(spark, model):
    valid_rows = [
        (None, generate_text(1, 9), "x"),
        (9, generate_text(2, 9), "y"),
        (9, generate_text(2, 9), "y"),
    ]
    unidentifiable_rows = [
        (1, None, None),
        (2, "", None),
        (3, "12 + 7 😀", None),
        (4, "это совсем другой язык и другие буквы", None),
    ]
    docs_df = create_documents_df(
        spark, valid_rows + unidentifiable_rows, "rejected string"
    )
    predictions = collect_by_doc_id(
        with_language(docs_df.filter("doc_id < 9"), model),
        "language",
        "language_score",
        "rejected",
    )
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0.0, True)
    assert predictions[4][0] in LANGUAGES and predictions[4][2]
    assert rows(drop_unidentified(docs_df, model)) == valid_rows


def test_supports_more_languages_than_dimensions(spark):
    low_dim_model = train_language_model(
        create_labelled_df(spark, range(60), 60),
        LanguageTrainingConfig(steps=300, dimensions=2),
    )
    assert (
        with_language(create_labelled_df(spark, range(100, 130), 30), low_dim_model)
        .filter("language <> lang")
        .count()
        == 0
    )


def test_training_sample_is_bounded_and_retains_rare_language(spark):
    docs_df = create_documents_df(
        spark,
        [(n, "x" * 100 + str(n), "rare" if n < 3 else "common") for n in range(2000)],
        "lang string",
    )
    assert Counter(
        LanguageTrainingConfig(sample_rows=40).sample(docs_df)["lang"].to_pylist()
    ) == {"common": 20, "rare": 3}
    assert Counter(
        LanguageTrainingConfig(sample_bytes=1000).sample(docs_df)["lang"].to_pylist()
    ) == {"common": 5, "rare": 3}


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(logits * 3, labels) == pytest.approx(3, rel=0.1)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = create_documents_df(spark, [(1, "some words", None)], "lang string")
    assert rows(
        with_language(docs_df, train_language_model(docs_df)), "language", "rejected"
    ) == [("und", True)]
