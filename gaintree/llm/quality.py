"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. A line's emission score depends on its own features and
those of both neighbours, and a transition weight favours runs of the same label. Forward-backward
computes each line's probability of being good; the document score is their length-weighted mean.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from gaintree.functions.values import column
from gaintree.llm.batches import to_list_array, batch_udf, sizes_to_offsets
from gaintree.llm.columns import clean_text_column, with_struct_fields
from gaintree.llm.line_features import N_BINS, N_FEATURES, extract_line_features
from gaintree.llm.training import balanced_sample, minimize, sigmoid

# One weight per line position (current, previous, next), feature and bin, plus a padding bin.
_SHAPE = (3 * N_FEATURES, N_BINS + 1)
_REGULARIZATION = 4.0
# Document-level labels are constant across lines, so the transition weight needs a larger penalty.
_STAY_PENALTY_PER_LINE = 0.005


@dataclass(frozen=True)
class QualityModel:
    """CRF emission weights for "good" (``evidence``) and the same-label transition (``stay``)."""

    evidence: np.ndarray
    stay: float

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return the quality score and per-line marginal probabilities for each text."""
        lines = extract_line_features(texts)
        chains = LinearChainBatch(lines.per_text)
        emissions = self.evidence[chains.active_weights(lines.bins)].sum(axis=1)
        marginals, _, _ = chains.infer(emissions, self.stay)
        text_indices = np.repeat(np.arange(len(texts)), lines.per_text)
        good_chars = np.bincount(text_indices, marginals * lines.n_chars, len(texts))
        total_chars = np.bincount(text_indices, lines.n_chars, len(texts))
        return {
            "score": good_chars / np.maximum(total_chars, 1),
            "line_scores": to_list_array(marginals, lines.per_text),
        }


class LinearChainBatch:
    """A batch of concatenated line sequences for vectorised message passing."""

    def __init__(self, lengths: np.ndarray) -> None:
        offsets = sizes_to_offsets(lengths)
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        self._is_first = positions == 0
        self._is_last = np.roll(positions == 0, -1)
        self._steps = np.split(
            np.argsort(positions), np.cumsum(np.bincount(positions))
        )[1:-1]

    def active_weights(self, bins: np.ndarray) -> np.ndarray:
        """Return the indices of the weights activated by each line and its neighbours."""
        prev_bins = np.where(self._is_first[:, None], N_BINS, np.roll(bins, 1, axis=0))
        next_bins = np.where(self._is_last[:, None], N_BINS, np.roll(bins, -1, axis=0))
        return (
            np.hstack([bins, prev_bins, next_bins]) + np.arange(_SHAPE[0]) * _SHAPE[1]
        )

    def n_equal_neighbours(self, labels: np.ndarray) -> int:
        """Count the pairs of adjacent lines that have the same label."""
        return np.count_nonzero(labels[~self._is_last] == labels[~self._is_first])

    def infer(
        self, emissions: np.ndarray, transition: float
    ) -> tuple[np.ndarray, float, float]:
        """Run the forward-backward algorithm in log-odds space.

        Returns each line's probability of being good, the expected number of adjacent pairs with
        the same label, and the log partition function.
        """

        def compute_message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + transition, 0) - np.logaddexp(
                log_odds, transition
            )

        forward = emissions.copy()
        backward = emissions.copy()
        for line_indices in self._steps:
            forward[line_indices] += compute_message(forward[line_indices - 1])
        for line_indices in reversed(self._steps):
            backward[line_indices - 1] += compute_message(backward[line_indices])
        left = forward[~self._is_last]
        right = backward[~self._is_first]
        p_equal = sigmoid(
            transition + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        log_z = np.logaddexp(forward, np.where(self._is_last, 0, transition)).sum()
        return sigmoid(forward + backward - emissions), p_equal.sum(), log_z


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_docs: int = 6000,
) -> QualityModel:
    """Fit the CRF by conditional likelihood, using at most ``max_docs`` rows of ``labels``.

    Each line inherits its document's label: 1 for good or 0 for bad. Other label values, unmatched
    labels and blank texts are ignored, and rows are deduplicated. Features are computed on the
    executors, and the driver collects 15 bytes per line. With no labels, every line scores 0.5.
    """
    label_df = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    sampled = balanced_sample(label_df.where("label IN (0, 1)"), max_docs, "id")
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    bins, lengths, doc_labels = _extract_training_features(
        texts.join(broadcast(sampled), "id"), "label", max_docs
    )
    is_good = np.repeat(np.array(doc_labels, float), lengths)
    return _fit(
        bins, lengths, is_good, _REGULARIZATION + _STAY_PENALTY_PER_LINE * len(bins)
    )


def fit_quality_on_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    labels_col: str = "line_labels",
    max_docs: int = 6000,
) -> QualityModel:
    """Fit the CRF on at most ``max_docs`` documents that have a label for each non-blank line.

    Line-level labels also let the model learn boundaries between good and bad lines, such as menus
    and footers around an article. ``labels_col`` is an array of 1 (good) and 0 (bad), ordered like
    ``line_scores``. A document is skipped if its array is null, contains other values, or does not
    match its line count. Rows are deduplicated. With no labels, every line scores 0.5.
    """
    labelled_docs = docs.select(
        column(id_col).alias("id"),
        column(text_col).alias("text"),
        column(labels_col).cast("array<int>").alias("marks"),
    )
    valid_docs = labelled_docs.where("forall(marks, x -> x IN (0, 1))").withColumn(
        "label", lit(0)
    )
    sampled = (
        balanced_sample(valid_docs, max_docs, "id").select("id", "draw").distinct()
    )
    bins, lengths, line_labels = _extract_training_features(
        valid_docs.join(broadcast(sampled), "id"), "marks", max_docs
    )
    is_aligned = lengths == [len(labels) for labels in line_labels]
    is_good = np.array(
        [x for labels in compress(line_labels, is_aligned) for x in labels], float
    )
    return _fit(
        bins[np.repeat(is_aligned, lengths)],
        lengths[is_aligned],
        is_good,
        _REGULARIZATION,
    )


def _extract_training_features(
    sampled: DataFrame, label_col: str, max_docs: int
) -> tuple[np.ndarray, np.ndarray, list]:
    """Collect the per-line feature bins, line counts and labels of the sampled texts."""

    def pack_feature_bins(texts: pa.Array) -> list[bytes]:
        lines = extract_line_features(texts)
        return [
            bins.tobytes()
            for bins in np.split(lines.bins, np.cumsum(lines.per_text)[:-1])
        ]

    packed_bins = batch_udf(pack_feature_bins, "binary")(
        clean_text_column("text")
    ).alias("bins")
    features = sampled.select("draw", label_col, packed_bins).distinct()
    rows = features.orderBy("draw", label_col, "bins").limit(max_docs).collect()
    return (
        np.frombuffer(b"".join(row.bins for row in rows), np.uint8).reshape(
            -1, N_FEATURES
        ),
        np.array([len(row.bins) // N_FEATURES for row in rows], int),
        [row[label_col] for row in rows],
    )


def _fit(
    bins: np.ndarray,
    lengths: np.ndarray,
    is_good: np.ndarray,
    transition_penalty: float,
) -> QualityModel:
    chains = LinearChainBatch(lengths)
    active_indices = chains.active_weights(bins)
    observed_equal = chains.n_equal_neighbours(is_good)
    # Parameters are deltas between adjacent bins, so empty bins are smoothed towards neighbours.
    to_weights = np.triu(np.ones((_SHAPE[1], _SHAPE[1])))
    to_weights[:N_BINS, N_BINS] = 0
    penalty = np.append(np.full(np.prod(_SHAPE), _REGULARIZATION), transition_penalty)

    def build_model(params: np.ndarray) -> QualityModel:
        return QualityModel(
            (params[:-1].reshape(_SHAPE) @ to_weights).ravel(), params[-1]
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        emissions = model.evidence[active_indices].sum(axis=1)
        marginals, expected_equal, log_z = chains.infer(emissions, model.stay)
        emission_grad = np.bincount(
            active_indices.ravel(),
            np.repeat(marginals - is_good, _SHAPE[0]),
            np.prod(_SHAPE),
        )
        gradient = np.append(
            emission_grad.reshape(_SHAPE) @ to_weights.T,
            expected_equal - observed_equal,
        )
        loss = (
            log_z
            - emissions @ is_good
            - model.stay * observed_equal
            + penalty @ params**2 / 2
        )
        return loss, gradient + penalty * params

    return build_model(
        minimize(compute_loss_and_gradient, np.zeros(len(penalty)), max_steps=100)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add the ``score``, ``line_scores`` (one per non-blank line) and ``predicted`` columns.

    ``score`` is the expected fraction of the text in good lines, from 0 to 1. ``predicted`` is 1
    if the score is at least ``threshold``, otherwise 0. Null, empty and blank texts score 0.
    Rows are scored independently, so there is no shuffle and duplicates get identical results.
    """
    predict_udf = batch_udf(model.predict, "score double, line_scores array<double>")
    scored = with_struct_fields(docs, predict_udf(clean_text_column(text_col)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
