"""Sets of word shingles as 64-bit hashes, and their one-permutation MinHash signatures."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaintree.llm.batches import splitmix64, split_words, sizes_to_offsets

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``n_words``-word shingle hashes of each ASCII-lowercased text.

    A text shorter than ``n_words`` yields one shingle, and a text with no words yields none.
    """
    text_indices, word_ids, vocab = split_words(pc.ascii_lower(texts))
    word_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    lengths = np.bincount(text_indices, minlength=len(texts))
    padded = np.zeros(len(word_ids) + (len(texts) + 1) * n_words, np.uint64)
    padded[np.arange(len(word_ids)) + text_indices * n_words] = word_hashes[word_ids]
    hashes = padded[:-n_words]
    for offset in range(1, n_words):
        hashes = hashes * _HASH_BASE + padded[offset : offset - n_words]
    hashes = splitmix64(hashes)
    sizes = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
    starts = sizes_to_offsets(lengths + n_words)[:-1]
    return [
        _sorted_unique(hashes[start : start + n])
        for start, n in zip(starts, sizes, strict=True)
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]


def minhash_signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures: the minimum hash in each bin of the hash range.

    Each empty bin copies the first non-empty bin in its own random probe sequence (optimal
    densification, Shrivastava 2017). All bins of an empty set remain empty.
    """
    sizes = np.array([len(members) for members in sets])
    hashes = np.concatenate(sets)
    bins = ((hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
    min_hashes = np.full(len(sets) * n_bins, _EMPTY_BIN)
    np.minimum.at(
        min_hashes, np.repeat(np.arange(len(sets)) * n_bins, sizes) + bins, hashes >> 1
    )
    min_hashes = min_hashes.reshape(len(sets), n_bins)

    signatures = min_hashes.copy()
    seeds = np.arange(n_bins, dtype=np.uint64) << 32
    rows, empty_bins = np.nonzero((min_hashes == _EMPTY_BIN) & (sizes > 0)[:, None])
    attempts = count(1)
    while len(rows):
        probe_bins = (
            splitmix64(seeds + np.uint64(next(attempts))) % np.uint64(n_bins)
        ).astype(np.int64)
        signatures[rows, empty_bins] = fill_values = min_hashes[
            rows, probe_bins[empty_bins]
        ]
        rows = rows[fill_values == _EMPTY_BIN]
        empty_bins = empty_bins[fill_values == _EMPTY_BIN]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split signatures into ``n_bands`` equal bands and hash each with its index to an LSH key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = splitmix64(keys * _HASH_BASE + values)
    return keys.view(np.int64)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes of ``left`` and ``right`` sets, valid where ``groups`` differ.

    Only shingles that occur in more than one group are counted. They form the columns of an
    incidence matrix, which is multiplied in column chunks to bound memory use.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_duplicate = np.concatenate(([False], np.diff(hashes[order]) == 0))
    shingle_ids = np.cumsum(~is_duplicate) - 1
    is_shared = np.zeros(shingle_ids[-1] + 1, bool)
    is_shared[
        shingle_ids[is_duplicate & (groups[set_ids] != np.roll(groups[set_ids], 1))]
    ] = True
    shared_mask = is_shared[shingle_ids]
    set_ids = set_ids[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]

    chunk_size = min(2**22 // len(sets), int(is_shared.sum())) + 1
    offsets = np.searchsorted(
        columns, np.arange(0, is_shared.sum() + chunk_size, chunk_size)
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start, end in pairwise(offsets):
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[set_ids[start:end], columns[start:end] % chunk_size] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
