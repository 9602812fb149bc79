"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. One binary logistic classifier per bit is trained on hashed character
n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the codeword nearest to
their margins, weighting each classifier by its training accuracy on that language.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaintree.functions.values import column
from gaintree.llm.batches import batch_udf
from gaintree.llm.columns import clean_text_column, with_struct_fields
from gaintree.llm.training import balanced_sample, minimize, sigmoid

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_REGULARIZATION = 2e-5
_EXCERPT_CHARS = 60


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: languages, +1/-1 codewords, a weight column per bit, and decoding weights."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: pa.Array, min_gap: float) -> dict[str, np.ndarray]:
        """Return the predicted language, score and ambiguity flag for each text."""
        features = _features(texts.to_pylist(), len(self.weights))
        can_predict = features.any(axis=1) & bool(self.languages)
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            margins = (features @ self.weights).astype(np.float64)
            loss = np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
            loss += np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
            likelihood = np.exp(loss.min(axis=1, keepdims=True) - loss)
            probs[:, :-2] = likelihood / likelihood.sum(axis=1, keepdims=True)
        second_score, top_score = (
            np.sort(probs, axis=1)[:, -2:] * can_predict[:, None]
        ).T
        labels = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": labels[np.where(can_predict, probs.argmax(axis=1), -1)],
            "score": top_score,
            "ambiguous": ~can_predict | (top_score - second_score < min_gap),
        }


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_docs: int = 2000,
    n_features: int = 4096,
) -> LanguageModel:
    """Train on a sample of at most ``max_docs`` documents, roughly balanced across languages.

    Each document yields two examples, its full text and a short excerpt, so the model also handles
    short texts. Rows with no language or no letters are skipped, and duplicate rows count once.
    Features are computed on the executors and collected compressed; they take up
    ``8 * max_docs * n_features`` bytes on the driver once decompressed.
    """

    def featurize_and_compress(texts: pa.Array) -> list[bytes]:
        pairs = (
            [text, text[len(text) // 2 :][:_EXCERPT_CHARS]]
            for text in texts.to_pylist()
        )
        return [
            zlib.compress(_features(pair, n_features).tobytes(), 1) for pair in pairs
        ]

    labeled_docs = docs.select(
        column(id_col).alias("id"),
        column(text_col).alias("text"),
        column(lang_col).cast("string").alias("label"),
    )
    features_col = batch_udf(featurize_and_compress, "binary")(
        clean_text_column("text")
    ).alias("features")
    sample = balanced_sample(labeled_docs, max_docs, features_col).collect()
    features = np.empty((2 * len(sample), n_features), np.float32)
    labels = []
    for row in sample:
        for vector in np.frombuffer(zlib.decompress(row.features), np.float32).reshape(
            2, -1
        ):
            if vector.any():
                features[len(labels)] = vector
                labels.append(row.label)
    return _fit(features[: len(labels)], np.array(labels, object))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", min_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns based only on the text.

    A text is ambiguous if its top two scores differ by less than ``min_gap``; ties are broken by
    language name. Null texts, texts with no letters, and all texts if the model is empty are
    labeled ``und`` with score 0 and flagged as ambiguous. No shuffle is required.
    """
    predict_udf = batch_udf(
        lambda texts: model.predict(texts, min_gap),
        "lang_pred string, score double, ambiguous boolean",
    )
    return with_struct_fields(docs, predict_udf(clean_text_column(text_col)))


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language and large pairwise Hamming distances.

    Up to seven languages use an exhaustive code, with one bit per binary split. Larger sets use
    the rows of a Hadamard matrix, any two of which differ in half their bits.
    """
    if n_languages <= 7:
        splits = np.arange(1, max(2, 2**n_languages // 2))
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    hadamard = np.ones((1, 1), int)
    while len(hadamard) < n_languages:
        hadamard = np.kron([[1, 1], [1, -1]], hadamard)
    return hadamard[:n_languages, 1:]


def _fit(features: np.ndarray, labels: np.ndarray) -> LanguageModel:
    languages, label_indices = np.unique(labels, return_inverse=True)
    code_matrix = codewords(len(languages))
    bits = code_matrix[label_indices].astype(np.float32)

    def logistic_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ weights * bits
        penalty = _REGULARIZATION * len(bits)
        loss = np.logaddexp(0, -margins).sum(dtype=float) + penalty / 2 * np.vdot(
            weights, weights
        )
        return loss, penalty * weights - ((sigmoid(-margins) * bits).T @ features).T

    initial_weights = np.zeros((features.shape[1], code_matrix.shape[1]), np.float32)
    weights = minimize(logistic_loss, initial_weights, max_steps=40)
    n_correct = np.ones(code_matrix.shape)
    np.add.at(n_correct, label_indices, features @ weights * bits > 0)
    decoding_weights = n_correct / n_correct.mean(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), code_matrix, weights, decoding_weights)


def _features(texts: list[str], n_features: int) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies, or zeros if no letters."""
    features = np.zeros((len(texts), n_features), np.float32)
    for row, text in enumerate(texts):
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(chars.view("<U1"))
        if not is_letter.any():
            continue
        # Collapse each run of non-letters into a single zero.
        chars = (chars * is_letter)[
            is_letter | np.concatenate(([True], is_letter[:-1]))
        ]
        hashes = np.zeros(len(chars) + 1, np.uint32)
        ngrams = []
        for offset in range(_LONGEST_NGRAM):
            hashes = (hashes[:-1] + chars[offset:] + 1) * np.uint32(0x9E3779B1)
            ngrams.append(hashes >> 12)
        counts = np.bincount(
            np.concatenate(ngrams) % np.uint32(n_features), minlength=n_features
        )
        features[row] = counts / counts.sum()
    return np.sqrt(features)
