"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Probabilities are calibrated on held-out texts so that low-confidence predictions can be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_like

from tiffin.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from tiffin.llm.frames import collect_balanced_sample
from tiffin.llm.words import sliding_uint64_view, concat_text_bytes, make_text_udf

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_BYTES = 4
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
# Training passage lengths, in words. Mixing lengths lets the model handle short texts too.
_PASSAGE_WORDS = (2, 4, 8, 16, 32, 64)
_CALIBRATION_EVERY = 5
# Initial learning rates. Each embedding receives only a fraction of a passage's gradient.
_EMBEDDING_RATE, _SOFTMAX_RATE = 20.0, 0.02


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of lowercased words into buckets.

    Returns a bucket matrix with one row per n-gram length, and each text's column offsets.
    A subword may start or end with a word separator. Bucket 0 means no subword.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = concat_text_bytes(pc.binary_join_element_wise("", lowered, " "))
    is_letter = _IS_LETTER.take(data)
    byte_windows = sliding_uint64_view(data * is_letter)
    is_letter = np.append(is_letter, np.zeros(_MAX_SUBWORD_BYTES, bool))
    buckets = np.empty((_MAX_SUBWORD_BYTES, len(data)), np.int64)
    is_subword = is_letter[: len(data)]
    for length in range(1, _MAX_SUBWORD_BYTES + 1):
        if length == 2:
            is_subword = is_subword | is_letter[1 : len(data) + 1]
        elif length > 2:
            inner_masks = (
                is_letter[shift : len(data) + shift] for shift in range(1, length - 1)
            )
            is_subword = np.logical_and.reduce(list(inner_masks))
        hashed = (
            byte_windows << 64 - 8 * length >> 24 | length
        ) * GOLDEN_GAMMA >> 64 - _BUCKET_BITS
        np.multiply(hashed.view(np.int64), is_subword, out=buckets[length - 1])
    return buckets, offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class _LanguageSignals(NamedTuple):
    logits: np.ndarray
    subwords: np.ndarray
    familiarity: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A softmax classifier over mean subword embeddings, with calibration and rejection settings.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + patience)`` to
    avoid overconfidence on very short texts. ``min_familiarity`` is the minimum vocabulary
    coverage, i.e. the fraction of a text's subwords seen in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax_weights: np.ndarray
    sharpness: float = 1.0
    patience: float = 0.0
    min_familiarity: float = 0.0

    def identify(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return a struct of predicted ``lang``, calibrated probability ``score`` and ``rejected``.

        A prediction is rejected if vocabulary coverage is too low or the score is below
        ``min_score``. The default threshold only rejects predictions that are more likely wrong
        than right, so a text that quotes another language is still accepted.

        Texts are never truncated, and ties resolve to the first entry in ``languages``. Null texts
        and texts without letters are labeled ``und``, scored 0 and rejected. The same applies to
        every text if the model had no training data.
        """

        def predict_batch(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            signals = self._evidence(texts)
            probs = self._chances(signals)
            valid = has_letter.fill_null(False).to_numpy(False) & bool(self.languages)
            labels = pa.array([*self.languages, UNDETERMINED])
            lang = labels.take(
                np.where(valid, probs.argmax(axis=1), len(self.languages))
            )
            score = np.where(valid, probs.max(axis=1), 0.0)
            rejected = (
                ~valid
                | (score < min_score)
                | (signals.familiarity < self.min_familiarity)
            )
            return pa.StructArray.from_arrays(
                [lang, score, rejected], ["lang", "score", "rejected"]
            )

        predict_udf = make_text_udf(
            predict_batch, "lang string, score double, rejected boolean"
        )
        return predict_udf(text, regexp_like(text, lit(r"\p{L}")))

    def _evidence(self, texts: pa.Array) -> _LanguageSignals:
        buckets, offsets = hash_subwords(texts)
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        subword_counts, in_vocab_counts = np.zeros((2, len(texts)))
        for text_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
            # Sum long texts in chunks to bound the memory used by embedding lookups.
            for chunk_start in range(start, end, 4096):
                chunk_buckets = buckets[
                    :, chunk_start : min(chunk_start + 4096, end)
                ].ravel()
                vectors = self.embeddings.take(chunk_buckets, axis=0)
                sums[text_idx] += np.ones(len(chunk_buckets), np.float32) @ vectors
                subword_counts[text_idx] += np.count_nonzero(chunk_buckets)
                in_vocab_counts[text_idx] += np.count_nonzero(vectors[:, 0] != 0)
        divisor = np.maximum(subword_counts, 1)
        logits = sums / divisor[:, None] @ self.softmax_weights
        return _LanguageSignals(logits, subword_counts, in_vocab_counts / divisor)

    def _chances(self, signals: _LanguageSignals) -> np.ndarray:
        length_scale = signals.subwords / np.maximum(
            signals.subwords + self.patience, 1
        )
        return _softmax(signals.logits * (self.sharpness * length_scale)[:, None])

    def calibrated(self, texts: pa.Array, label_ids: np.ndarray) -> LanguageModel:
        """Return the model with the logit scaling that minimizes log loss on held-out examples.

        ``min_familiarity`` is set to half the 1st percentile of their vocabulary coverage.
        """
        if not len(texts):
            return self
        signals = self._evidence(texts)

        def log_loss(model: LanguageModel) -> float:
            true_label_probs = model._chances(signals)[
                np.arange(len(label_ids)), label_ids
            ]
            return -np.log(true_label_probs + 1e-6).mean()

        cutoff = float(np.quantile(signals.familiarity, 0.01)) / 2
        grid = product(2.0 ** np.arange(-2, 4.5, 0.5), [0, 4, 16, 64, 256, 1024])
        models = (
            replace(self, sharpness=a, patience=b, min_familiarity=cutoff)
            for a, b in grid
        )
        return min(models, key=log_loss)


def _split_passages(
    examples: list[tuple[str, int]], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into passages of random length, dropping passages without letters."""
    passages, label_ids = [], []
    for text, label_id in examples:
        words = text.split()
        offsets = sizes_to_offsets(rng.choice(_PASSAGE_WORDS, len(words)))
        for start, end in zip(offsets[offsets < len(words)], offsets[1:]):
            if any(map(str.isalpha, passage := " ".join(words[start:end]))):
                passages.append(passage)
                label_ids.append(label_id)
    return pa.array(passages, pa.string()), np.array(label_ids, np.int64)


def _train_sgd(
    model: LanguageModel,
    passages: pa.Array,
    label_ids: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy with single-passage SGD and linear learning rate decay."""
    embeddings = model.embeddings
    softmax_weights = model.softmax_weights
    buckets, offsets = hash_subwords(passages)
    for step, passage_idx in enumerate(rng.integers(len(label_ids), size=steps)):
        passage_buckets = buckets[:, offsets[passage_idx] : offsets[passage_idx + 1]]
        subwords, counts = np.unique(
            passage_buckets[passage_buckets > 0], return_counts=True
        )
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        mean_embedding = frequencies @ embeddings[subwords]
        gradient = _softmax(mean_embedding @ softmax_weights)
        gradient[label_ids[passage_idx]] -= 1
        gradient *= 1 - step / steps
        embeddings[subwords] -= _EMBEDDING_RATE * np.outer(
            frequencies, softmax_weights @ gradient
        )
        softmax_weights -= _SOFTMAX_RATE * np.outer(mean_embedding, gradient)


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 2 << 20,
    embedding_dim: int = 16,
    steps_per_language: int = 4000,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``(text, lang)`` rows.

    Samples at most ``sample_rows`` full texts, about ``sample_bytes`` in total, balanced across
    languages; allow 0.5 MB per language. Every fifth text of each language is held out for
    calibration. Rows with nulls and extra columns are ignored, and duplicate rows count once.
    """
    examples = docs.select("text", col("lang").cast("string").alias("label"))
    texts, labels = collect_balanced_sample(examples, sample_rows, sample_bytes)
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    train_set, calibration_set = [], []
    for label_id, language in enumerate(languages):
        language_texts = texts.filter(
            [label == language for label in labels]
        ).to_pylist()
        for i, text in enumerate(language_texts, 1):
            (train_set if i % _CALIBRATION_EVERY else calibration_set).append(
                (text, label_id)
            )
    passages, label_ids = _split_passages(train_set, rng)
    # Out-of-vocabulary subwords keep a zero vector, so they contribute no signal.
    embeddings = np.zeros((1 << _BUCKET_BITS, embedding_dim), np.float32)
    seen_buckets = (
        np.flatnonzero(np.bincount(hash_subwords(passages)[0].ravel())[1:]) + 1
    )
    embeddings[seen_buckets] = rng.normal(0, 0.01, (len(seen_buckets), embedding_dim))
    softmax_weights = rng.normal(
        0, embedding_dim**-0.5, (embedding_dim, max(len(languages), 1))
    )
    model = LanguageModel(languages, embeddings, softmax_weights.astype(np.float32))
    if len(label_ids):
        _train_sgd(model, passages, label_ids, steps_per_language * len(languages), rng)
    return model.calibrated(*_split_passages(calibration_set, rng))
