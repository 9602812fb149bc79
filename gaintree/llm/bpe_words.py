r"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into words.

The words are the special tokens and, between them, the matches of
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from gaintree.llm.batches import to_bytes_and_offsets, sizes_to_offsets

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class WordSplitter:
    """Finds word boundaries using character classes, which are computed lazily and cached."""

    def __init__(self, special_tokens: Iterable[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._class_of: np.ndarray | None = None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as bytes, in order, and the word count of each text."""
        raw, byte_offsets = to_bytes_and_offsets(texts)
        joined = raw.decode()
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_offsets = sizes_to_offsets(np.asarray(pc.utf8_length(texts)))
        special_spans = [
            m.span()
            for span in pairwise(char_offsets)
            for m in self._special.finditer(joined, *span)
        ]
        is_boundary = np.zeros(len(chars) + 1, bool)
        is_boundary[char_offsets] = True
        is_boundary[np.array(special_spans, int)] = True

        classes = self._classes(chars)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; if it is a space, it joins the word.
        before_word = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_word_start[:-2] |= before_word
        is_word_start[1:-1] &= ~(before_word & (chars[:-1] == ord(" ")))
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_word_start[start] and not is_boundary[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        is_start_byte = np.append(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80, True)
        is_start_byte[is_start_byte.copy()] = is_word_start
        word_offsets = np.flatnonzero(is_start_byte).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(raw)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return words, np.diff(np.searchsorted(word_offsets, byte_offsets))

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        """Classify characters with the tokenizer's tables, as letters vary by Unicode version."""
        if self._class_of is None:
            self._class_of = np.full(0x110000, _UNSEEN, np.uint8)
        classes = self._class_of.take(chars)
        unseen = np.unique(chars[classes == _UNSEEN])
        if not len(unseen):
            return classes
        self._class_of[unseen] = _OTHER
        for char_class, pattern in _CLASS_PATTERNS.items():
            class_filter = Split(Regex(f"[^{pattern}]+"), "removed")
            for run, _ in class_filter.pre_tokenize_str("".join(map(chr, unseen))):
                self._class_of[list(map(ord, run))] = char_class
        return self._class_of.take(chars)
