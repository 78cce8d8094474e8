"""Text quality classification using a support vector machine on Naive Bayes features (NBSVM).

The model follows Wang and Manning, "Baselines and Bigrams" (2012). Training follows Hsieh et
al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tiffin.llm.arrays import hash_pairs, mix64, sorted_unique
from tiffin.llm.frames import collect_balanced_sample
from tiffin.llm.words import TokenizedBatch, make_text_udf, chunk_texts

_FEATURE_BITS = 20
_FEATURES = 1 << _FEATURE_BITS
# Labels to sample per training row. Oversampling leaves enough examples of a minority class.
_LABELS_PER_ROW = 4
# Sigmoid slope, chosen so that a text on the positive margin scores 0.95.
_SCORE_SLOPE = 3.0

# Uppercase letters, other letters and digits each map to one class. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def _hash_ngrams(
    tokens: np.ndarray, batch: TokenizedBatch, max_n: int
) -> list[np.ndarray]:
    """Hash the n-grams up to ``max_n`` starting at each word, truncated at text boundaries."""
    ngrams = [tokens]
    last_words = batch.bounds[1:][batch.counts > 0] - 1
    for _ in range(1, max_n):
        suffix_hashes = np.roll(ngrams[-1], -1)
        suffix_hashes[last_words] = 0
        ngrams.append(hash_pairs(tokens, suffix_hashes))
    return ngrams


def _word_shape_features(batch: TokenizedBatch, trigrams: np.ndarray) -> np.ndarray:
    """Hash each word's language-independent shape: boundary byte classes and trigram frequency."""
    doc_trigrams = hash_pairs(trigrams, batch.owners.astype(np.uint64))
    _, trigram_idx, counts = np.unique(
        doc_trigrams, return_inverse=True, return_counts=True
    )
    shape = np.minimum(np.log2(counts), 4).astype(np.uint64)[trigram_idx]
    for offsets in (
        batch.starts,
        np.maximum(batch.ends - 2, batch.starts),
        batch.ends - 1,
    ):
        shape = shape << 8 | _BYTE_CLASSES[batch.data[offsets]]
    return mix64(shape)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs as two parallel arrays.

    Features are hashed 1- and 2-grams of words and 1- to 3-grams of word shapes.
    """
    batch = TokenizedBatch(texts)
    *word_ngrams, trigrams = _hash_ngrams(batch.hashes(), batch, 3)
    ngrams = np.stack(
        word_ngrams + _hash_ngrams(_word_shape_features(batch, trigrams), batch, 3)
    )
    features = (ngrams >> 64 - _FEATURE_BITS).view(np.int64)
    packed_pairs = sorted_unique((batch.owners << _FEATURE_BITS | features).ravel())
    return packed_pairs >> _FEATURE_BITS, (packed_pairs & _FEATURES - 1).astype(
        np.int32
    )


def log_count_ratios(
    rows: list[np.ndarray], targets: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute positive-to-negative log-count ratios; features seen at most once get zero."""
    counts = np.zeros((2, _FEATURES))
    for features, target in zip(rows, targets):
        counts[int(target > 0), features] += 1
    in_vocab = counts.sum(axis=0) > 1
    neg_counts, pos_counts = counts[:, in_vocab] + smoothing
    ratios = np.zeros(_FEATURES, np.float32)
    ratios[in_vocab] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    cost: float,
    max_epochs: int = 40,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse ``(features, values)`` rows and return its weights and bias.

    Each coordinate descent step optimizes one row's dual variable, clipped to ``[0, cost]``.
    """
    weights = np.zeros(_FEATURES)
    bias = 0.0
    alphas = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = targets[i] * (weights[features] @ values + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost)
            if step := (new_alpha - alphas[i]) * targets[i]:
                weights[features] += step * values
                bias, alphas[i] = bias + step, new_alpha
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over binary n-gram features, scaled by ``ratios`` and L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, where 0.5 or more predicts high quality.

        The score is suitable for ranking but is not a probability. Texts are never truncated.
        Null and empty texts are scored from the bias alone.
        """
        return make_text_udf(self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_indices, features = extract_ngram_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        dot_products = np.bincount(
            text_indices, values * self.weights[features], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return pa.array((1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    sample_bytes: int = 16 << 20,
    cost: float = 10.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train a quality classifier on ``(doc_id, text)`` and ``(doc_id, quality)`` rows.

    Quality 1 is the positive class. Samples at most ``sample_rows`` full texts, about
    ``sample_bytes`` in total, balanced across both classes. Rows with nulls, labels other than 0
    and 1, and extra columns are ignored. Duplicate rows count once, and a text with both labels
    counts toward both classes. With no labeled texts, every score is 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    # Limit the labels to a broadcastable size so the join does not shuffle the texts.
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "label").limit(
        _LABELS_PER_ROW * sample_rows
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts, label_ids = collect_balanced_sample(examples, sample_rows, sample_bytes)
    rows, targets = [], 2 * np.array(label_ids, np.float64) - 1
    for chunk in chunk_texts(texts):
        text_indices, features = extract_ngram_features(texts[chunk])
        rows += np.split(
            features, np.searchsorted(text_indices, range(1, chunk.stop - chunk.start))
        )
    ratios = log_count_ratios(rows, targets, smoothing)
    rows = [features[ratios[features] != 0] for features in rows]
    normalized_rows = [
        (row, ratios[row] / (np.linalg.norm(ratios[row]) or 1)) for row in rows
    ]
    weights, bias = fit_linear_svm(normalized_rows, targets, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)
