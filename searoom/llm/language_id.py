"""Language identification with a byte-level convolutional network.

Filters of several widths slide over a window of one-hot bytes, followed by max pooling, ReLU and a softmax
over the languages. Each text is split into windows, whose predictions are averaged, weighted by length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from searoom.llm.frames import Chunks, add_python_columns, column, sanitize_text_column
from searoom.llm.sampling import sample_by_label

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it is safe for padding short windows.
_PADDING = b"\xff"
_BATCH_SIZE = 64


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. Training uses at most `max_windows` windows."""

    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    max_windows: int = 24_000
    max_languages: int = 1000
    steps: int = 1000
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A trained network. Each array in `filters` is indexed by (kernel offset, byte, filter)."""

    languages: list[str]
    window_bytes: int
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        encoded = [
            text.encode() if any(map(str.isalpha, text)) else b"" for text in texts
        ]
        windows, text_indices = _split_into_windows(encoded, self.window_bytes)
        scores = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = windows[start : start + _BATCH_SIZE]
            lengths = (batch != _PADDING[0]).sum(axis=1, keepdims=True)
            probabilities = self._probabilities(_max_pool(self._responses(batch)))
            np.add.at(
                scores,
                text_indices[start : start + _BATCH_SIZE],
                probabilities * lengths,
            )
        return [
            (
                (
                    self.languages[text_scores.argmax()],
                    float(text_scores.max() / text_scores.sum()),
                )
                if raw
                else (UNDETERMINED, 0.0)
            )
            for raw, text_scores in zip(encoded, scores)
        ]

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [*self.filters, self.weights, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        feature_maps = self._responses(windows)
        pooled = _max_pool(feature_maps)
        logit_grads = self._probabilities(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.split(
            logit_grads @ self.weights.T * (pooled > 0), len(self.filters), axis=1
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    pooled_grad.astype(offset_grad.dtype),
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return a (position, window, filter) feature map per width. Convolving one-hot input sums kernel rows."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            n_positions = self.window_bytes - len(kernel) + 1
            feature_maps.append(kernel[0].take(by_position[:n_positions], axis=0))
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
        return feature_maps

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fl->wl", pooled, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_network(
    labelled_docs: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    text_column: str = "text",
    language_column: str = "lang",
) -> ByteNetwork:
    """Train on one pseudo-random window per text, from a stratified sample with an equal quota per language.

    Rows with a null language or no letters are ignored. If no rows remain, the network has no languages.
    """
    examples = _sample_windows(labelled_docs, settings, text_column, language_column)
    languages, labels = np.unique(
        [language for language, _ in examples], return_inverse=True
    )
    rng = np.random.default_rng(settings.seed)
    n_filters = settings.filters_per_width
    network = ByteNetwork(
        languages.tolist(),
        settings.window_bytes,
        [
            rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
            for width in settings.widths
        ],
        rng.normal(0, 0.1, (n_filters * len(settings.widths), len(languages))),
        np.zeros(len(languages)),
    )
    if examples:
        windows, _ = _split_into_windows(
            [bytes(window) for _, window in examples], settings.window_bytes
        )
        _train_with_adam(network, windows, labels, settings, rng)
    return network


def identify_languages(
    docs: DataFrame, network: ByteNetwork, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using all windows of each text without truncation.

    Null texts and texts with no letters get `und` and 0, as do all texts if the network has no languages.
    Ties are broken by the sort order of the languages.
    Preserves all rows, including duplicates, and replaces same-named columns. Empty input gives empty output.
    """

    def predict_languages(chunks: Chunks) -> Iterator[list]:
        for (texts,) in chunks:
            yield network.predict(texts)

    return add_python_columns(
        docs,
        [sanitize_text_column(text_column)],
        predict_languages,
        "lang_pred string, score double",
    )


def _sample_windows(
    labelled_docs: DataFrame,
    settings: NetworkSettings,
    text_column: str,
    language_column: str,
) -> list[tuple]:
    df = labelled_docs.select(
        column(language_column).cast("string").alias("label"),
        sanitize_text_column(text_column).alias("text"),
    )
    df = df.filter(col("label").isNotNull())
    label_counts = dict(
        df.groupBy("label").count().limit(settings.max_languages + 1).collect()
    )
    if len(label_counts) > settings.max_languages:
        raise ValueError(
            f"{language_column} has more than {settings.max_languages} values"
        )
    text_bytes = col("text").cast("binary")
    n_starts = greatest(length(text_bytes) - settings.window_bytes + 1, lit(1))
    window = substring(
        text_bytes,
        (pmod(xxhash64(text_bytes), n_starts) + 1).cast("int"),
        settings.window_bytes,
    )
    windows = df.filter(col("text").rlike(r"\p{L}")).select(
        "label", window.alias("example")
    )
    quotas = {
        label: max(1, settings.max_windows // len(label_counts))
        for label in label_counts
    }
    return sample_by_label(windows, lit(1), quotas, label_counts)


def _train_with_adam(
    network: ByteNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> None:
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
        # Randomly truncate some windows to mimic the final, partial window of a text.
        lengths = rng.integers(
            settings.window_bytes // 8, 4 * settings.window_bytes, (_BATCH_SIZE, 1)
        )
        batch = np.where(
            np.arange(settings.window_bytes) < lengths,
            windows[batch_indices],
            _PADDING[0],
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        gradients = network.gradients(batch, labels[batch_indices])
        for param, (exp_avg, exp_avg_sq), gradient in zip(
            network.parameters(), moments, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * (exp_avg / (1 - 0.9**step))
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )


def _split_into_windows(
    texts: list[bytes], window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded windows of all texts as rows of bytes, and the index of each window's source text."""
    counts = [-(-len(text) // window_bytes) for text in texts]
    padded = b"".join(
        text.ljust(count * window_bytes, _PADDING) for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, window_bytes), np.repeat(
        np.arange(len(texts)), counts
    )


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    return (
        np.concatenate(
            [feature_map.max(axis=0) for feature_map in feature_maps], axis=1
        )
        .clip(min=0)
        .astype(float)
    )
