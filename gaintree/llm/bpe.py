"""Byte-level BPE encoding and decoding that match the ``tokenizers`` library.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair encodes to
itself (Berglund and van der Merwe, 2023). A word's encoding is therefore determined by the last
token of each of its prefixes. Each task builds a trie of the distinct words in a few megabytes of
text and propagates the last token from parent to child, so shared prefixes are encoded only once.
No shuffle is required.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from gaintree.functions.values import column
from gaintree.llm.batches import (
    to_list_array,
    batch_udf,
    to_bytes_and_offsets,
    iter_chunks,
    sizes_to_offsets,
)
from gaintree.llm.bpe_words import WordSplitter
from gaintree.llm.columns import clean_text_column, with_struct_fields

_MEGABYTES_PER_TRIE = 10
_PAIR_CACHE_SIZE = 300_000
_ROOT = -1


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, read from its ``tokenizer.json``."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        ids = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, token_id in (ids | self.special).items():
            is_special = token in self.special
            raw = (
                token.encode()
                if is_special
                else bytes(char_to_byte[char] for char in token)
            )
            self.token_bytes[token_id] = raw

        self.merge_rank: dict[tuple[int, int], int] = {}
        self.origin = {ids[char]: (-1, None, None) for char in char_to_byte}
        for rank, merge in enumerate(spec["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = ids[first]
            right = ids[second]
            merged = ids[first + second]
            if (
                merged in self.origin
                or left not in self.origin
                or right not in self.origin
            ):
                raise ValueError(
                    f"merge {rank} of {path} does not make a new token of older ones"
                )
            self.merge_rank[left, right] = rank
            self.origin[merged] = (rank, left, right)

        reachable: set[int] = set()
        for token, (rank, left, right) in self.origin.items():
            if rank < 0 or (
                {left, right} <= reachable and self.stay_apart(left, right, rank)
            ):
                reachable.add(token)
        self.token_of = {self.token_bytes[token]: token for token in reachable}

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoing the tokens' own merges in reverse order visits every pair of subtokens that was
        adjacent at the boundary, along with the rank at which that pair was replaced.
        """
        while self.merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origin[left]
            right_rank, right_head, _ = self.origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = (byte for byte in range(256) if byte not in printable)
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


class TrieEncoder:
    """Encodes a batch of texts in one depth-first traversal of the trie of its distinct words."""

    def __init__(self, vocabulary: Vocabulary, match_special: bool) -> None:
        special = vocabulary.special if match_special else {}
        self._vocabulary = vocabulary
        self._splitter = WordSplitter(special)
        self._special = {text.encode(): token_id for text, token_id in special.items()}
        self._fits: dict[int, bool] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_counts = zip(
            *map(self._splitter.split, iter_chunks(texts)), strict=True
        )
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary)
        encodings = self._walk(dict_encoded.dictionary.take(order))
        ids = encodings.take(np.argsort(order)).take(dict_encoded.indices)
        text_offsets = np.asarray(ids.offsets)[
            sizes_to_offsets(np.concatenate(word_counts))
        ]
        return to_list_array(ids.flatten(), np.diff(text_offsets))

    def _walk(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the sorted ``words``.

        Sorted words form an implicit trie in depth-first order: each word adds the nodes after its
        common prefix with the previous word. ``path`` is a stack holding the last token of each
        prefix. The token most recently seen for the same (previous token, byte) pair is tried
        first and is usually correct.
        """
        token_bytes = self._vocabulary.token_bytes
        pair_cache = self._fits
        transitions = {}
        token_lengths = list(map(len, token_bytes))
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        path = [_ROOT] * ((pc.max(pc.binary_length(words)).as_py() or 0) + 1)
        ids, offsets = array("i"), [0]
        for word, depth in zip(
            words.to_numpy(False), _common_prefix_lengths(words), strict=True
        ):
            for byte in word[depth:]:
                token = transitions.get(transition_key := path[depth] << 8 | byte, 0)
                depth += 1
                if not (
                    word.endswith(token_bytes[token], 0, depth)
                    and pair_cache.get(path[depth - token_lengths[token]] << 24 | token)
                ):
                    token = transitions[transition_key] = self._last_token(
                        word, depth, path
                    )
                path[depth] = token
            if word in self._special:
                ids.append(self._special[word])
            else:
                while depth:
                    ids.append(path[depth])
                    depth -= token_lengths[path[depth]]
            offsets.append(len(ids))
        reversed_encodings = to_list_array(
            np.array(ids[::-1], np.int32), np.diff(offsets)[::-1]
        )
        return reversed_encodings.take(np.arange(len(words))[::-1])

    def _last_token(self, word: bytes, end: int, path: list[int]) -> int:
        """Return the unique suffix token of ``word[:end]`` compatible with the preceding token."""
        bytes_to_token = self._vocabulary.token_of
        for start in range(end - 1, 0, -1):
            if (token := bytes_to_token.get(word[start:end])) is not None:
                if (
                    compatible := self._fits.get(pair := path[start] << 24 | token)
                ) is None:
                    compatible = self._fits[pair] = self._vocabulary.stay_apart(
                        path[start], token
                    )
                if compatible:
                    return token
        return bytes_to_token[word[:end]]


def _common_prefix_lengths(words: pa.Array) -> list[int]:
    """Return the length in bytes of each word's common prefix with the previous word."""
    raw, offsets = to_bytes_and_offsets(words)
    data = np.frombuffer(raw, np.uint8)
    sizes = np.diff(offsets)
    prefix_lengths = np.zeros(len(words), int)
    active = np.arange(1, len(words))
    depth = 0
    while len(active):
        active = active[np.minimum(sizes[active], sizes[active - 1]) > depth]
        active = active[
            data[offsets[active] + depth] == data[offsets[active - 1] + depth]
        ]
        prefix_lengths[active] = depth = depth + 1
    return prefix_lengths.tolist()


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    match_special: bool = True,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full text, without added tokens or truncation.

    With ``match_special``, special token strings in the text are encoded as those tokens; otherwise
    they are treated as ordinary text. ``packed`` returns the ids as binary (four little-endian
    bytes per id) instead of an array. ``round_trip`` also adds the ``decoded`` column from
    :func:`decode` without needing a second Python worker.

    Null and empty texts have no tokens. Duplicate rows get identical results.
    """
    encoder = TrieEncoder(vocabulary, match_special)
    decoder = _make_decoder(vocabulary)

    def encode_texts(texts: pa.Array) -> dict:
        ids = encoder(texts)
        return {
            "token_ids": _pack_token_ids(ids) if packed else ids,
            "n_tokens": pc.list_value_length(ids),
            "decoded": (
                pa.concat_arrays(list(map(decoder, iter_chunks(ids))))
                if round_trip
                else None
            ),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if round_trip else ""
    encode_udf = batch_udf(encode_texts, schema, _MEGABYTES_PER_TRIE)
    return with_struct_fields(docs, encode_udf(clean_text_column(text_col)))


def _pack_token_ids(ids: pa.Array) -> list[bytes]:
    return [np.asarray(row.values).astype("<u4").tobytes() for row in ids]


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode arrays of token ids, including special tokens, into a ``decoded`` text column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    ids = column(ids_col).try_cast("array<int>")
    return encoded.withColumn(
        "decoded", batch_udf(_make_decoder(vocabulary), "string")(ids)
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    token_bytes = pa.array([*vocabulary.token_bytes, b""], pa.binary())
    unknown_id = len(token_bytes) - 1

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(unknown_id))
        tokens = token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        sizes = np.asarray(pc.list_value_length(id_lists).fill_null(0))
        joined = pc.binary_join(to_list_array(tokens, sizes), b"")
        return pa.array([raw.decode(errors="replace") for raw in joined.to_pylist()])

    return decode_ids


def token_counter(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Return a column function computing ``n_tokens``, as in :func:`encode`, for non-null text."""
    encoder = TrieEncoder(vocabulary, match_special=True)
    return batch_udf(
        lambda texts: pc.list_value_length(encoder(texts)), "long", _MEGABYTES_PER_TRIE
    )
