"""Line-level character, word and repetition features for the quality model."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaintree.llm.batches import to_bytes_and_offsets, splitmix64, split_words

N_FEATURES = 15
N_BINS = 12

# UTF-8 byte classes: lowercase letters (plus the lead bytes of most non-ASCII letters), uppercase
# letters, digits, whitespace, prose punctuation, and continuation bytes. All others are symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes([*range(0xC3, 0xE2), *range(0xE3, 0xEE)]),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    bytes(range(0x80, 0xC0)),
)
_CONTINUATION, _SYMBOL = 5, 6
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _SYMBOL,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts, in input order."""

    per_text: np.ndarray
    n_chars: np.ndarray
    bins: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute binned features for each non-blank line."""
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(pc.list_flatten(line_lists))
    non_blank = np.asarray(pc.not_equal(trimmed, ""))
    lines = trimmed.filter(non_blank)
    text_ids = np.asarray(pc.list_parent_indices(line_lists))[non_blank]
    n_chars = np.asarray(pc.utf8_length(lines))
    line_codes = np.asarray(lines.dictionary_encode().indices)
    _, inverse, counts = np.unique(
        text_ids << 32 | line_codes, return_inverse=True, return_counts=True
    )
    features = np.column_stack(
        [
            *_character_features(lines, n_chars),
            *_word_features(lines, text_ids, n_chars),
            1 - 1 / counts[inverse],
            (np.log2(n_chars) / 12) ** 2,
        ]
    )
    # Square-root binning gives finer resolution near zero, where even small ratios are informative.
    bins = np.minimum(np.sqrt(features) * N_BINS, N_BINS - 1).astype(np.uint8)
    return LineFeatures(np.bincount(text_ids, minlength=len(texts)), n_chars, bins)


def _character_features(lines: pa.Array, n_chars: np.ndarray) -> list[np.ndarray]:
    """Compute each line's character class ratios and whether it ends in terminal punctuation."""
    (raw_bytes, offsets), n_classes = to_bytes_and_offsets(lines), _SYMBOL + 1
    flat_indices = np.repeat(np.arange(len(lines)) * n_classes, np.diff(offsets))
    flat_indices += np.frombuffer(raw_bytes.translate(_BYTE_TO_CLASS), np.uint8)
    counts = np.bincount(flat_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )
    last_bytes = np.frombuffer(raw_bytes, np.uint8)[offsets[1:] - 1]
    return [
        *np.delete(counts, _CONTINUATION, 1).T / n_chars,
        np.isin(last_bytes, list(b'.!?"')),
    ]


def _word_features(
    lines: pa.Array, text_ids: np.ndarray, n_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute the short-word ratio, mean word length, and word and trigram repetition ratios.

    Word repetition is measured within the line, trigram repetition within both line and text.
    """
    line_ids, word_ids, vocabulary = split_words(lines)
    n_words = np.bincount(line_ids, minlength=len(lines))

    def word_ratio(matched_line_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_line_ids, minlength=len(lines)) / n_words

    def duplicate_ratio(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return the fraction of each line's values that already occurred in the same group.

        The line id is packed into each hash's low bits, so duplicates sort after the original.
        """
        line_mask = np.uint64(2 ** len(lines).bit_length() - 1)
        hashes = splitmix64(values + (group_ids.astype(np.uint64) << 32)) & ~line_mask
        sorted_hashes = np.sort(hashes | line_ids.astype(np.uint64))
        duplicates = sorted_hashes[1:][
            (sorted_hashes[1:] ^ sorted_hashes[:-1]) <= line_mask
        ]
        return word_ratio((duplicates & line_mask).astype(np.int64))

    codes = word_ids.astype(np.uint64) + 1
    same_line = np.diff(line_ids, prepend=-1) == 0
    prev_codes = np.roll(codes, 1) * same_line
    trigrams = splitmix64(
        codes + (prev_codes << 21) + (np.roll(prev_codes, 1) * same_line << 42)
    )
    return [
        word_ratio(line_ids[np.asarray(pc.utf8_length(vocabulary))[word_ids] <= 3]),
        (n_chars / n_words / 16) ** 2,
        word_ratio(line_ids[codes == prev_codes]),
        duplicate_ratio(codes, line_ids),
        duplicate_ratio(trigrams, line_ids),
        duplicate_ratio(trigrams, text_ids[line_ids]),
    ]
