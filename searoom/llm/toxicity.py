"""Toxicity classification using an SVM with a subsequence string kernel and Nyström landmarks.

A sentence's margin is that of its most toxic word, as in multiple-instance SVMs (Andrews, Tsochantaridis
and Hofmann, 2002). Training alternates between selecting that word (the witness) for each labelled sentence
and refitting the SVM. The kernel lets a word with inserted or missing letters score almost like the
word itself.

A text's score combines its maximum margin with the mean of its top 1% of margins. Calibration learns from
the labels how to weight a single toxic word against many, which matters when such words also have benign uses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from searoom.llm.arrays import find_key_runs
from searoom.llm.frames import Chunks, add_python_columns, column, sanitize_text_column
from searoom.llm.lookups import materialize_lookup_table
from searoom.llm.sampling import sample_by_label
from searoom.llm.string_kernel import SubsequenceKernel
from searoom.llm.toxic_sentences import (
    MAX_WORD_CHARS,
    Sentences,
    label_sentences,
    split_long_word,
    words_of,
)

_WORD_CACHE_SIZE = 500_000
# Prior weights for the `_summarize_margins` features. Calibration starts here and stays close on small samples.
_PRIOR_WEIGHTS = (3.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Whole texts are sampled, up to a total of `max_toxic_bytes` and `max_clean_bytes`."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    max_toxic_bytes: int = 4 << 20
    max_clean_bytes: int = 12 << 20
    n_landmarks: int = 768
    words_per_pass: int = 2000
    passes: int = 3
    penalty: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM. The margin is `bias` plus the weighted sum of a word's kernel values with the landmarks."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: tuple[float, ...] = _PRIOR_WEIGHTS

    def margins(self, words: list[str]) -> np.ndarray:
        """Return each word's margin, positive if toxic. A very long word gets the maximum over its spans."""
        if not self.landmarks:
            return np.full(len(words), self.bias)
        sums = self.kernel.against(
            [word[:MAX_WORD_CHARS] for word in words], self._folded
        )
        long_words = (
            (index, word)
            for index, word in enumerate(words)
            if len(word) > MAX_WORD_CHARS
        )
        if extra_spans := {
            (index, span)
            for index, word in long_words
            for span in split_long_word(word)[1:]
        }:
            indices, spans = zip(*extra_spans)
            np.maximum.at(sums, list(indices), self.kernel.against(spans, self._folded))
        return sums + self.bias

    def probability(self, margins: np.ndarray) -> float:
        """Return the probability that a text is toxic, given the margins of its tokens."""
        return float(
            _sigmoid(math.sumprod(self.calibration, _summarize_margins(margins)))
        )

    @cached_property
    def _folded(self) -> np.ndarray:
        return self.kernel.fold(self.landmarks, self.coefficients)


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join documents to labels on `doc_id`, returning `text` and `toxic`. Conflicts resolve to toxic."""
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        docs.select("doc_id", "text")
        .join(materialize_lookup_table(doc_labels), "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity(
    labelled: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a bounded sample of sentences or longer texts that are labelled 1 (toxic) or 0 (clean).

    Rows with any other label or without text are ignored, and duplicates count once. If no word distinguishes
    toxic texts from clean ones, e.g. when either class is missing, the model classifies everything as clean.
    """
    rows = labelled.select(
        column(label_column).try_cast("int").alias("label"),
        sanitize_text_column(text_column).alias("example"),
    )
    rows = rows.filter(col("label").isin(0, 1) & (col("example") != ""))
    size_bytes = octet_length("example")
    bytes_by_label = dict(rows.groupBy("label").agg(F.sum(size_bytes)).collect())
    budgets = {0: settings.max_clean_bytes, 1: settings.max_toxic_bytes}
    return train(
        Sentences.of(sample_by_label(rows, size_bytes, budgets, bytes_by_label)),
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and its `worst_word`.

    Every word is scored, regardless of text length; ties for `worst_word` go to the first occurrence.
    Null texts and texts without words get a score of 0 and a null `worst_word`. All rows are preserved, including
    duplicates, and existing columns with the output names are replaced. Empty input gives empty output.
    """

    def score_texts(chunks: Chunks) -> Iterator[list]:
        margin_cache: dict[str, float] = {}
        for (texts,) in chunks:
            if len(margin_cache) > _WORD_CACHE_SIZE:
                margin_cache.clear()
            tokenized = [words_of(text) for text in texts]
            uncached = list(set().union(*tokenized).difference(margin_cache))
            margin_cache.update(zip(uncached, model.margins(uncached).tolist()))
            scored = (
                (
                    words,
                    np.fromiter(
                        map(margin_cache.__getitem__, words), float, len(words)
                    ),
                )
                for words in tokenized
            )
            yield [
                (
                    (model.probability(margins), words[margins.argmax()])
                    if words
                    else (0.0, None)
                )
                for words, margins in scored
            ]

    return add_python_columns(
        docs,
        [sanitize_text_column(text_column)],
        score_texts,
        "score double, worst_word string",
    )


def train(sentences: Sentences, settings: ToxicitySettings) -> ToxicityModel:
    """Fit the SVM on in-memory sentences and calibrate it against their text-level labels."""
    fallback_model = ToxicityModel(settings.kernel, [], np.empty(0), bias=-1.0)
    if sentences.in_toxic_text.all() or not sentences.in_toxic_text.any():
        return fallback_model
    labels = label_sentences(sentences)
    if not labels.suspects.any() or not labels.is_clean.any():
        return fallback_model

    clean_ids = np.flatnonzero(labels.is_clean)
    word_counts = np.bincount(sentences.word)
    # The first pass has no model to mine hard negatives with, so start from the most frequent clean words.
    margins = np.where(labels.is_clean, word_counts, labels.suspicion)
    negatives = np.empty(0, int)
    for _ in range(settings.passes):
        witnesses = sentences.word[
            sentences.strongest(sentences.sentence, labels.suspects, margins)
        ]
        n_sentences = np.bincount(witnesses)
        positives = _top_words(
            np.flatnonzero(n_sentences), n_sentences, settings.words_per_pass
        )
        negatives = _top_words(
            np.union1d(
                negatives, _top_words(clean_ids, margins, settings.words_per_pass)
            ),
            margins,
        )
        examples = np.concatenate([positives, negatives])
        model = _fit_word_svm(
            sentences.vocabulary[positives],
            sentences.vocabulary[negatives],
            word_counts[examples],
            settings,
        )
        margins = model.margins(sentences.vocabulary.tolist())

    text_spans = find_key_runs(sentences.text)
    features = np.array(
        [_summarize_margins(margins[sentences.word[span]]) for span in text_spans]
    )
    return replace(
        model,
        calibration=_calibrate(
            features, sentences.in_toxic_text[[span.start for span in text_spans]]
        ),
    )


def _summarize_margins(margins: np.ndarray) -> tuple[float, float, float]:
    """Return calibration features for n margins: the maximum, the mean of the top 2 + ceil(n / 100), and a constant."""
    top_margins = np.sort(margins)[-2 - len(margins) // 100 :].tolist()
    return top_margins[-1], sum(top_margins) / len(top_margins), 1.0


def _top_words(
    word_ids: np.ndarray, scores: np.ndarray, limit: int | None = None
) -> np.ndarray:
    return word_ids[np.argsort(-scores[word_ids], kind="stable")][:limit]


def _fit_word_svm(
    positives: np.ndarray,
    negatives: np.ndarray,
    counts: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Fit one SVM, using the leading positive and negative words as landmarks. Frequent words get more weight."""
    landmarks = [*positives[: settings.n_landmarks // 2], *negatives][
        : settings.n_landmarks
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        settings.kernel.matrix(landmarks, landmarks)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = settings.kernel.matrix([*positives, *negatives], landmarks) @ whitening
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = settings.penalty * np.sqrt(counts)
    weights = _solve_svm(
        np.column_stack([features, np.ones(len(labels))]), labels, costs
    )
    return ToxicityModel(
        settings.kernel, landmarks, whitening @ weights[:-1], float(weights[-1])
    )


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize L2-regularized squared hinge loss by Newton's method in the primal (Chapelle, 2007)."""
    support = np.ones(len(labels), bool)
    for _ in range(30):
        scale = np.sqrt(costs[support])
        scaled = features[support] * scale[:, None]
        weights = np.linalg.solve(
            scaled.T @ scaled + np.eye(features.shape[1]),
            scaled.T @ (scale * labels[support]),
        )
        previous = support
        support = labels * (features @ weights) < 1
        if (support == previous).all():
            break
    return weights


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling with a Gaussian prior. Steps use a bound on the curvature, so they never overshoot."""
    prior = weights = np.array(_PRIOR_WEIGHTS)
    step = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(500):
        weights = weights - step @ (
            features.T @ (_sigmoid(features @ weights) - is_toxic) + weights - prior
        )
    return tuple(weights.tolist())


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
