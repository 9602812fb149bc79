"""Detect credentials in text using regex patterns and a randomness model.

The patterns match password and token assignments, access keys and long hexadecimal strings. Other
long strings are classified by the log-likelihood ratio of two character-level Markov models, one
trained on random strings and one on ordinary identifiers. Scanning does not require a shuffle.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from gaintree.functions.values import column
from gaintree.llm.batches import batch_udf
from gaintree.llm.columns import clean_text_column, unused_prefix, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Maps each kind to a regex that captures the secret value, and that value's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    MODEL_KIND: (r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
}

# The models' alphabet, grouped by character class. "^" is the start-of-string marker.
_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-", "^")
_ALPHABET = "".join(_CLASSES)
_TO_STATE = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))

_SECRETS_SCHEMA = (
    "secrets array<struct<kind string, start int, value_start int, end int>>"
)


class Span(NamedTuple):
    """The location of a match. The secret value itself begins at ``value_start``."""

    kind: str
    start: int
    value_start: int
    end: int


@dataclass(frozen=True)
class SecretModel:
    """Secret detector. ``log_ratio[a, b, c]`` is log2(P_random(c | a b) / P_ordinary(c | a b))."""

    log_ratio: np.ndarray
    min_bits: float

    def bits_per_char(self, token: str) -> float:
        """Return the mean log-likelihood ratio of a string of letters, digits and ``+/_-``."""
        states = np.frombuffer(
            f"^^{token.rstrip('=')}".encode().translate(_TO_STATE), np.uint8
        )
        return float(self.log_ratio[states[:-2], states[1:-1], states[2:]].mean())

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, ordered by start offset and then kind."""
        results: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in _PATTERNS.items():
            # Prefilter with Arrow's regex engine, which skips non-matches far faster than Python.
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                text = texts[row].as_py()
                matches = re.finditer(pattern, text, re.ASCII)
                spans = [
                    Span(kind, m.start(), *m.span(1))
                    for m in matches
                    if len(m[1]) >= min_length
                ]
                results[row] += (
                    self._random(text, spans, results[row])
                    if kind == MODEL_KIND
                    else spans
                )
        return [sorted(spans, key=lambda span: span.start) for spans in results]

    def _random(
        self, text: str, candidates: list[Span], pattern_spans: list[Span]
    ) -> list[Span]:
        covered = np.zeros(len(text), bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        uncovered = (
            span for span in candidates if not covered[span.start : span.end].all()
        )
        return [
            x
            for x in uncovered
            if self.bits_per_char(text[x.start : x.end]) >= self.min_bits
        ]


def fit_secret_model(
    samples: DataFrame,
    sample_col: str = "sample",
    label_col: str = "is_secret",
    min_bits: float = 1,
) -> SecretModel:
    """Fit both second-order Markov models on all strings in ``samples``.

    Character trigrams are counted in Spark, so the alphabet size bounds the collected result. Rows
    with nulls are dropped, duplicates are counted, and a class with no samples gets a uniform
    model. A string is flagged if its log-likelihood ratio is at least ``min_bits`` per character.
    """
    cleaned = regexp_replace(column(sample_col), "[^A-Za-z0-9+/_-]+", "^^")
    padded = concat(lit("^^"), cleaned)
    trigrams = samples.select(
        column(label_col).cast("boolean").alias("is_secret"),
        explode(regexp_extract_all(padded, lit(r"(?=(..[^\^]))"))).alias("triple"),
    )
    counts = np.zeros((2, *3 * [len(_ALPHABET)]))
    for is_secret, trigram, n in (
        trigrams.dropna().groupBy("is_secret", "triple").count().collect()
    ):
        counts[(int(is_secret), *trigram.encode().translate(_TO_STATE))] = n
    ratio = _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
    return SecretModel(np.log2(ratio).astype(np.float32), min_bits)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(c | a b) by interpolating trigram, bigram and character-class models.

    The class model prevents words from unseen languages from being classified as random.
    """
    class_ids = np.repeat(np.arange(len(_CLASSES)), [len(chars) for chars in _CLASSES])
    class_sizes = np.bincount(class_ids)
    class_counts = np.zeros(3 * [len(_CLASSES)]) + class_sizes / len(_ALPHABET)
    class_indices = np.ix_(class_ids, class_ids, class_ids)
    np.add.at(class_counts, class_indices, counts)
    class_probs = (class_counts / class_counts.sum(-1, keepdims=True) / class_sizes)[
        class_indices
    ]

    def smooth(observed: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (observed + len(_ALPHABET) * prior) / (
            observed.sum(-1, keepdims=True) + len(_ALPHABET)
        )

    bigram_probs = smooth(counts.sum(0), class_probs)
    return (smooth(counts, bigram_probs) + bigram_probs + 2 * class_probs) / 4


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with every :class:`Span` in the text, ordered by start, then kind.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Matches of the same kind
    are leftmost and non-overlapping; an ``assign`` span runs from the keyword to the end of the
    value. The model adds a ``random`` span only if pattern matches do not fully cover it. Null and
    empty texts have no secrets. Rows are scanned independently, so duplicates get the same result.
    """
    scan_udf = batch_udf(lambda texts: {"secrets": model.spans(texts)}, _SECRETS_SCHEMA)
    return with_struct_fields(docs, scan_udf(clean_text_column(text_col)))


def redact_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Scan like :func:`scan_secrets` and replace secret values with ``mask``, merging overlaps.

    Texts without secrets, including nulls, are unchanged. ``secrets`` refers to the original text.
    """
    masked_col = f"{unused_prefix(docs)}masked"

    def scan_and_mask(texts: pa.Array) -> dict:
        secrets = model.spans(texts)
        pairs = zip(texts, secrets, strict=True)
        return {
            "secrets": secrets,
            masked_col: [_mask_spans(text, spans, mask) for text, spans in pairs],
        }

    scan_udf = batch_udf(scan_and_mask, f"{_SECRETS_SCHEMA}, {masked_col} string")
    scanned = with_struct_fields(docs, scan_udf(clean_text_column(text_col)))
    return scanned.withColumn(text_col, coalesce(masked_col, column(text_col))).drop(
        masked_col
    )


def _mask_spans(value: pa.Scalar, spans: list[Span], mask: str) -> str | None:
    if not spans:
        return None
    text, segments, cursor = value.as_py(), [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
