"""Language identification from averaged, hashed subword embeddings.

Every letter contributes four subwords: the character n-grams of length 1 to 4 around it within its word. Their
embeddings are averaged over the whole text and fed to a linear softmax classifier. Embeddings are initialised to zero
and there is no bias term, so a script not seen in training gets the same score for every language.

Probabilities are calibrated by temperature scaling on documents held out from gradient descent. A prediction is
rejected unless its probability exceeds a confidence threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.columns import uniform, with_arrow_columns
from reelhouse.llm.texts import (
    SPACE,
    Words,
    map_characters,
    offsets_to_segment_ids,
    concat_ranges,
    fibonacci_hash,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.storage import stage

UNDETERMINED = "und"
SUBWORDS_PER_LETTER = 4

# Every Nth sampled document is held out from training for calibration.
_CALIBRATION_INTERVAL = 8
_TRAINING_BATCH_SIZE = 32


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Subwords:
    """Hashed subword features for a batch of texts, computed once per distinct word.

    ``word`` holds the vocabulary id of each token, and ``letter_bounds`` maps each id to its columns in ``hashed``.
    """

    def __init__(self, texts: pa.Array, buckets: int):
        words = Words.of(texts)
        self.word, vocabulary = words.numbered()
        self.text_bounds = words.text_bounds
        codes, bounds = map_characters(
            vocabulary, lambda char: ord(char.lower()[0]) if char.isalpha() else SPACE
        )
        letter_idx = np.flatnonzero(codes != SPACE)
        self.letter_bounds = np.searchsorted(letter_idx, bounds)
        prev, current, next1, next2 = (
            codes.take(letter_idx + shift, mode="wrap") for shift in (-1, 0, 1, 2)
        )
        self.hashed = np.empty((SUBWORDS_PER_LETTER, len(letter_idx)), np.intp)
        hashes = np.zeros(len(letter_idx), np.uint64)
        for row, context in zip(
            self.hashed, (current, prev, next1, np.where(next1 == SPACE, next1, next2))
        ):
            hashes = fibonacci_hash(hashes + context)
            row[:] = hashes % np.uint64(buckets)

    def text_means(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean-pool each row of ``table`` over each text's subwords. Return the means and letter counts per text."""
        text_ids = offsets_to_segment_ids(self.text_bounds)
        word_ids = offsets_to_segment_ids(self.letter_bounds)

        def sum_by_text(per_word: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_ids, per_word.take(self.word), len(self.text_bounds) - 1
            )

        num_letters = sum_by_text(np.diff(self.letter_bounds))
        per_word = (
            np.bincount(
                word_ids, row.take(self.hashed).sum(axis=0), len(self.letter_bounds)
            )
            for row in table
        )
        sums = np.column_stack([sum_by_text(values) for values in per_word])
        return (
            sums / np.maximum(SUBWORDS_PER_LETTER * num_letters, 1)[:, None],
            num_letters,
        )

    def shares(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets that occur in the given word spans and their relative frequencies in each span."""
        word_ids = self.word[concat_ranges(starts, lengths)]
        num_letters = self.letter_bounds[word_ids + 1] - self.letter_bounds[word_ids]
        span_ids = np.repeat(np.repeat(np.arange(len(starts)), lengths), num_letters)
        buckets, column = np.unique(
            self.hashed[:, concat_ranges(self.letter_bounds[word_ids], num_letters)],
            return_inverse=True,
        )
        flat_idx = (
            column.reshape(SUBWORDS_PER_LETTER, -1) + span_ids * len(buckets)
        ).ravel()
        counts = np.bincount(flat_idx, minlength=len(starts) * len(buckets)).reshape(
            len(starts), len(buckets)
        )
        return buckets, (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per hash bucket, one ``weights`` column per language and a fitted temperature."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters and sample size limits for training a :class:`LanguageModel`.

    Each language gets an equal quota of ``sample_rows`` and ``sample_bytes``. Its last document may exceed the byte
    quota.
    """

    sample_rows: int = 4000
    sample_bytes: int = 8 << 20
    buckets: int = 1 << 17
    dimensions: int = 16
    steps: int = 1200
    learning_rate: float = 1.0
    seed: int = 0

    def sample(self, docs: DataFrame) -> pa.Table:
        """Take a hash-based stratified sample of whole documents that have a language label and at least one letter."""
        labelled = docs.filter(
            F.isnotnull("lang")
            & (F.col("lang") != UNDETERMINED)
            & F.col("text").rlike(r"\p{L}")
        )
        counts = stage(labelled.groupBy("lang").count(), "languages")
        num_languages = max(counts.count(), 1)
        if num_languages > self.sample_rows:
            raise ValueError(
                f"{num_languages} languages do not fit a sample of {self.sample_rows} rows"
            )
        row_quota = self.sample_rows // num_languages
        byte_quota = self.sample_bytes // num_languages
        size = F.octet_length("text")
        random_value = uniform(self.seed, "doc_id", "text")
        candidates = lookup_join(
            labelled.select("lang", "text", random_value.alias("draw")),
            counts,
            ["lang"],
        )
        candidates = candidates.filter(
            F.col("draw") * F.col("count") < 2 * row_quota + 100
        ).distinct()
        window = (
            Window.partitionBy("lang")
            .orderBy(size > byte_quota, "draw")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        within_quota = (F.count("*").over(window) <= row_quota) & (
            F.sum(size).over(window) - size <= byte_quota
        )
        sampled = candidates.withColumn("fits", within_quota).filter("fits").toArrow()
        return sampled.sort_by([("lang", "ascending"), ("draw", "ascending")]).select(
            ["lang", "text"]
        )

    def fit(self, sample: pa.Table) -> LanguageModel:
        """Train with SGD on random spans of 1 to 32 words, so that the model also handles short texts."""
        languages, labels = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((self.buckets, self.dimensions), np.float32)
        weights = rng.standard_normal((self.dimensions, len(languages)), np.float32)
        if not len(languages):
            return LanguageModel((), embeddings, weights)
        subwords = _Subwords(sample["text"].combine_chunks(), self.buckets)
        num_words = np.diff(subwords.text_bounds)

        def sample_batch(
            doc_idx: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            batch_idx = rng.choice(doc_idx, _TRAINING_BATCH_SIZE)
            lengths = np.minimum(
                1 << rng.integers(6, size=len(batch_idx)), num_words[batch_idx]
            )
            starts = subwords.text_bounds[batch_idx] + rng.integers(
                num_words[batch_idx] - lengths + 1
            )
            return *subwords.shares(starts, lengths), labels[batch_idx]

        held_out = (
            np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
        ) % _CALIBRATION_INTERVAL == 0
        for learning_rate in np.linspace(
            self.learning_rate, 0, self.steps, endpoint=False, dtype=np.float32
        ):
            buckets, frequencies, targets = sample_batch(np.flatnonzero(~held_out))
            hidden = frequencies @ embeddings[buckets]
            error = _softmax(hidden @ weights)
            error[np.arange(len(targets)), targets] -= 1
            embeddings[buckets] -= learning_rate * (frequencies.T @ (error @ weights.T))
            weights -= learning_rate * (hidden.T @ error) / len(targets)
        if not held_out.any():
            return LanguageModel(tuple(languages), embeddings, weights)

        batches = [sample_batch(np.flatnonzero(held_out)) for _ in range(64)]
        logits = np.concatenate(
            [
                frequencies @ embeddings[buckets] @ weights
                for buckets, frequencies, _ in batches
            ]
        )
        temperature = fit_temperature(
            logits, np.concatenate([targets for *_, targets in batches])
        )
        return LanguageModel(tuple(languages), embeddings, weights, temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the softmax temperature in [0.25, 8] that maximises the likelihood of ``labels``."""

    def log_likelihood(temperature: float) -> float:
        return np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    return float(max(np.geomspace(0.25, 8, 81), key=log_likelihood))


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Rows with no language label or no letters are ignored."""
    return config.fit(config.sample(docs))


def with_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Add the predicted ``language``, its ``language_score`` in [0, 1], and a ``rejected`` flag.

    Scores at or below ``min_confidence`` are rejected, so the default rejects predictions that are at least as likely
    to be wrong as right. Text that is null or has no letters gets ``und`` with score 0, as does every text if the
    model has no languages.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)
    # Mean pooling commutes with the linear layer, so average whichever table has fewer columns.
    head = model.weights / model.temperature
    fuse_head = 0 < head.shape[1] <= head.shape[0]
    table, head = (
        (model.embeddings @ head, np.eye(head.shape[1]))
        if fuse_head
        else (model.embeddings, head)
    )
    table = np.ascontiguousarray(table.T)

    def predict_language(texts: pa.Array) -> tuple[np.ndarray, ...]:
        means, num_letters = _Subwords(texts, table.shape[1]).text_means(table)
        predicted = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if head.size:
            probabilities = _softmax(means[num_letters > 0] @ head)
            predicted[num_letters > 0], score[num_letters > 0] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return languages[predicted], score, score <= min_confidence

    return with_arrow_columns(
        docs,
        "language string, language_score double, rejected boolean",
        predict_language,
        "text",
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`with_language` rejects, leaving other rows unchanged."""
    predictions = with_language(
        docs.select("text", F.struct("*").alias("doc")), model, min_confidence
    )
    return predictions.filter(~F.col("rejected")).select("doc.*")
