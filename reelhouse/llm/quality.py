"""Document quality classification using gradient-boosted trees over document-level text features."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.boosting import BoostingConfig, BoostedTreesModel
from reelhouse.llm.columns import uniform, with_arrow_columns
from reelhouse.llm.texts import (
    Words,
    map_characters,
    dictionary_encode_slices,
    flatten_to_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_hashes,
)
from reelhouse.storage import stage

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "sentence_end",
    "comma",
    "punctuation",
    "symbol",
    "other",
)
FEATURE_NAMES = (
    "characters",
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "words",
    "word_length_mean",
    "word_length_deviation",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "top_phrase_share",
    "lines",
    "words_per_line",
    "repeated_line_share",
    "top_line_share",
)

_NGRAM_SIZE = 3
# Maps a Unicode category, or its first letter as a fallback, to a character class.
_CLASS_BY_CATEGORY = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_CLASS_BY_CHARACTER = {
    ".": "sentence_end",
    "?": "sentence_end",
    "。": "sentence_end",
    ",": "comma",
    "，": "comma",
}


def _classify_character(char: str) -> int:
    category = unicodedata.category(char)
    category_class = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(
        "space" if char.isspace() else _CLASS_BY_CHARACTER.get(char, category_class)
    )


def _repetition_ratios(
    text_ids: np.ndarray, keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of ``keys`` that are duplicates of any key and of the most frequent key."""
    unique_keys, counts = np.unique(
        (text_ids << 40) | (keys.astype(np.int64) & (1 << 40) - 1), return_counts=True
    )
    max_duplicates = np.zeros(n_texts, np.int64)
    np.maximum.at(max_duplicates, unique_keys >> 40, counts - 1)
    total = np.maximum(np.bincount(unique_keys >> 40, counts, n_texts), 1)
    return (
        np.bincount(unique_keys >> 40, counts - 1, n_texts) / total,
        max_duplicates / total,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per text, all 0 if null or empty. Word lengths are in bytes."""
    n_texts = len(texts)
    n_classes = len(CHARACTER_CLASSES)
    char_classes, char_offsets = map_characters(texts, _classify_character)
    class_counts = np.array(
        [
            np.bincount(segment, minlength=n_classes)
            for segment in np.split(char_classes, char_offsets[1:-1])
        ]
    )

    words = Words.of(texts)
    word_ids = words.numbered()[0]
    word_text_ids = offsets_to_segment_ids(words.text_bounds)
    n_words = np.diff(words.text_bounds)
    word_lengths = np.diff(words.bounds) - 1.0
    mean_length, mean_squared_length, short_word_ratio, long_word_ratio = (
        np.bincount(word_text_ids, values, n_texts) / np.maximum(n_words, 1)
        for values in (
            word_lengths,
            word_lengths**2,
            word_lengths <= 3,
            word_lengths >= 15,
        )
    )
    ngram_starts = concat_ranges(
        words.text_bounds[:-1], np.maximum(n_words - _NGRAM_SIZE + 1, 0)
    )

    data, byte_offsets = flatten_to_bytes(texts, b"\n")
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    is_nonempty = np.diff(line_offsets) > 1
    line_text_ids = offsets_to_segment_ids(np.searchsorted(line_offsets, byte_offsets))[
        is_nonempty
    ]
    n_lines = np.bincount(line_text_ids, minlength=n_texts)
    return np.column_stack(
        [
            np.diff(char_offsets),
            class_counts / np.maximum(np.diff(char_offsets), 1)[:, None],
            n_words,
            mean_length,
            np.sqrt(np.maximum(mean_squared_length - mean_length**2, 0)),
            short_word_ratio,
            long_word_ratio,
            *_repetition_ratios(word_text_ids, word_ids, n_texts),
            *_repetition_ratios(
                word_text_ids[ngram_starts],
                sliding_hashes(word_ids, _NGRAM_SIZE)[ngram_starts],
                n_texts,
            ),
            n_lines,
            n_words / np.maximum(n_lines, 1),
            *_repetition_ratios(
                line_text_ids,
                dictionary_encode_slices(data, line_offsets)[0][is_nonempty],
                n_texts,
            ),
        ]
    )


def with_text_features(docs: DataFrame) -> DataFrame:
    """Add a column for each text feature in ``FEATURE_NAMES``."""
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    return with_arrow_columns(
        docs, schema, lambda texts: extract_text_features(texts).T, "text"
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> BoostedTreesModel:
    """Train a classifier for ``labels`` (``doc_id``, ``quality``) on at most ``sample_rows`` labelled documents.

    Sampling uses a hash of the id, and only sampled data is broadcast or collected. Labels other than 0 and 1,
    conflicting labels, and labels with a null id or no matching document are ignored. Examples are deduplicated by id.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    doc_labels = stage(
        doc_labels.filter("label IN (0, 1)").withColumn(
            "draw", uniform(seed, "doc_id")
        ),
        "labels",
    )
    # Downsample before the sort and limit so that each task of a large table does not emit a full sample.
    downsampled = doc_labels.filter(
        F.col("draw") * doc_labels.count() < 2 * sample_rows + 100
    )
    sample = downsampled.orderBy("draw", "doc_id").limit(sample_rows).drop("draw")
    features = with_text_features(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    examples = (
        features.groupBy("doc_id")
        .agg(F.min(F.array("label", *FEATURE_NAMES)).alias("row"))
        .toArrow()
    )
    rows = (
        examples.sort_by("doc_id")["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(FEATURE_NAMES))
    )
    return boosting.fit(rows[:, 1:], rows[:, 0])


def with_quality_score(docs: DataFrame, model: BoostedTreesModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 given only the text. Null text is treated as empty."""
    return with_arrow_columns(
        docs,
        "quality_score double",
        lambda texts: [model.probabilities(extract_text_features(texts))],
        "text",
    )
