"""The final stage of tree growth: building small subtrees in memory within a single task.

Spark has already split every large node and shuffled the patterns of the small ones into batches
of bounded size. Another cluster-wide shuffle per level would move several times more counts than
there are patterns, so each batch is grown locally, vectorized over all nodes of a level. Split
decisions match those of :func:`gaintree.operators.levels.decide_nodes`.

Arrays such as ``node_ids`` and ``class_ids`` hold one integer ID per pattern.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from gaintree.functions.information import NOISE_TOLERANCE, SCORE_DECIMALS
from gaintree.functions.nodes import THRESHOLD_BRANCHES, ESCAPES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def finish_subtrees(
    patterns: pa.Table,
    by: Sequence[str],
    numbers: Mapping[int, str],
    max_depth: int,
    min_rows: float,
    schema: pa.Schema,
) -> pa.Table:
    """Grow the subtree below each distinct ``(*by, node)`` of ``patterns`` and return its nodes."""
    codes, values, widths = _encode_values(patterns["attr_values"].combine_chunks())
    classes = pc.unique(patterns["class_label"]).sort()
    class_ids = pc.index_in(patterns["class_label"], classes).to_numpy()
    weights = patterns["n_rows"].to_numpy().astype(np.float64)
    numeric_values = {attr: patterns[name].to_numpy() for attr, name in numbers.items()}

    node_ids = np.zeros(len(patterns), np.int64)
    for name in [*by, "node"]:
        node_ids, _, _ = _encode_pairs(
            node_ids, _encode(patterns[name].combine_chunks())[0]
        )
    first_idx = np.unique(node_ids, return_index=True)[1]
    nodes = (
        patterns.select([*by, "node"]).append_column("width", [widths]).take(first_idx)
    )

    levels = []
    while len(nodes):
        thresholds = np.full((len(nodes), len(codes)), np.nan)
        for attr, x in numeric_values.items():
            thresholds[:, attr] = _best_cuts(node_ids, x, class_ids, weights)
            threshold = thresholds[node_ids, attr]
            codes[attr] = np.select(
                [np.isnan(threshold) | (x <= threshold), x > threshold], [0, 1], 2
            )

        stats = {name: nodes[name] for name in nodes.column_names}
        stats |= _score_nodes(node_ids, codes, class_ids, weights, classes)
        stats |= _choose_splits(stats, thresholds, max_depth, min_rows)
        if "candidates" in schema.names:
            stats |= _build_node_details(stats, classes)
        levels.append(
            pa.table({name: stats[name] for name in schema.names}).cast(schema)
        )

        active = stats["splits"][node_ids]
        node_ids = node_ids[active]
        class_ids = class_ids[active]
        weights = weights[active]
        codes, numeric_values = codes[:, active], {
            attr: x[active] for attr, x in numeric_values.items()
        }
        branch_codes = codes[stats["best"][node_ids], np.arange(len(node_ids))]
        node_ids, parent_idx, value_idx = _encode_pairs(node_ids, branch_codes)
        nodes = _build_child_nodes(
            nodes.take(parent_idx), stats["best"][parent_idx], values.take(value_idx)
        )
    return pa.concat_tables(levels)


def _encode(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``column`` in order of appearance; return the codes and the dictionary."""
    encoded = column.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _encode_values(
    attr_values: pa.ListArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return an attribute-by-pattern code matrix, its dictionary, and each pattern's length.

    The first codes are reserved for threshold branches. Attributes absent from a tree are padded
    with a constant.
    """
    flat = attr_values.flatten()
    widths = pc.list_value_length(attr_values).to_numpy()
    codes, values = _encode(
        pa.concat_arrays([pa.array(THRESHOLD_BRANCHES, flat.type), flat])
    )
    matrix = np.zeros((len(widths), max(widths.max(), 1)), np.int32)
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = codes[
        len(THRESHOLD_BRANCHES) :
    ]
    return np.ascontiguousarray(matrix.T), values, widths


def _encode_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode pairs; return each row's code and each code's left and right values."""
    base = int(right.max(initial=0)) + 1
    codes, pairs = _encode(pa.array(left * base + right))
    return codes, *np.divmod(pairs.to_numpy(), base)


def _sum_bits(node: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Sum ``n * log2(total / n)`` per node. Numerically stable when ``n`` is close to ``total``."""
    return np.bincount(node, n * np.log1p((total - n) / n)) / np.log(2)


def _binary_entropy_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (
        a * np.log1p(b / np.maximum(a, 1)) + b * np.log1p(a / np.maximum(b, 1))
    ) / np.log(2)


def _running_sum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return cumulative sums within each group, in input order."""
    order = np.argsort(groups, kind="stable")
    sums = np.empty_like(values)
    sums[order] = np.cumsum(values[order])
    group_start_idx = order[np.searchsorted(groups[order], groups)]
    return sums - (sums - values)[group_start_idx]


def _best_cuts(
    node_ids: np.ndarray, x: np.ndarray, class_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each node's best threshold or NaN, as in :mod:`gaintree.operators.thresholds`."""
    cell_ids, cell_node, _ = _encode_pairs(node_ids, class_ids)
    cell_missing = np.bincount(cell_ids, weights * np.isnan(x))
    cell_known = np.bincount(cell_ids, weights) - cell_missing
    order = np.lexsort((x, node_ids))
    order = order[~np.isnan(x[order])]
    node = node_ids[order]
    cell = cell_ids[order]
    x = x[order]
    n = weights[order]

    left = _running_sum(n, cell)
    total = cell_known[cell]
    residual_delta = _binary_entropy_bits(left, total - left) - _binary_entropy_bits(
        left - n, total - left + n
    )
    cut_idx = np.flatnonzero((node[:-1] == node[1:]) & (x[:-1] < x[1:]))
    n_known, n_missing, missing_residual = (
        np.bincount(cell_node, cell_values)[node[cut_idx]]
        for cell_values in (
            cell_known,
            cell_missing,
            _binary_entropy_bits(cell_known, cell_missing),
        )
    )
    n_left = _running_sum(n, node)[cut_idx]
    split_info_bits = _binary_entropy_bits(
        n_left, n_known - n_left
    ) + _binary_entropy_bits(n_known, n_missing)
    gain_bits = (
        split_info_bits - missing_residual - _running_sum(residual_delta, node)[cut_idx]
    )
    gain_ratio = np.where(
        gain_bits <= NOISE_TOLERANCE * split_info_bits, 0, gain_bits / split_info_bits
    )

    ranked_idx = cut_idx[
        np.lexsort((-cut_idx, -np.rint(gain_ratio * 10.0**SCORE_DECIMALS)))
    ]
    best_idx = ranked_idx[np.unique(node[ranked_idx], return_index=True)[1]]
    midpoint = x[best_idx] / 2 + x[best_idx + 1] / 2
    thresholds = np.full(cell_node.max() + 1, np.nan)
    thresholds[node[best_idx]] = np.where(
        midpoint < x[best_idx + 1], midpoint, x[best_idx]
    )
    return thresholds


def _score_nodes(
    node_ids: np.ndarray,
    codes: np.ndarray,
    class_ids: np.ndarray,
    weights: np.ndarray,
    classes: pa.Array,
) -> dict:
    """Compute class statistics per node, and split scores as node-by-attribute matrices."""
    cell_ids, cell_node, cell_class = _encode_pairs(node_ids, class_ids)
    cell_n = np.bincount(cell_ids, weights)
    n_rows = np.bincount(cell_node, cell_n)
    n_classes = np.bincount(cell_node)
    order = np.lexsort((cell_class, -cell_n, cell_node))
    majority_idx = order[np.cumsum(n_classes) - n_classes]

    n_values, gain, split_info = (np.zeros((len(n_rows), len(codes))) for _ in range(3))
    for attr, value_ids in enumerate(codes):
        joint_ids, joint_cell, joint_value = _encode_pairs(cell_ids, value_ids)
        joint_n = np.bincount(joint_ids, weights)
        joint_node = cell_node[joint_cell]
        branch_ids, branch_node, _ = _encode_pairs(joint_node, joint_value)
        branch_n = np.bincount(branch_ids, joint_n)
        n_values[:, attr] = np.bincount(branch_node)
        split_info[:, attr] = (
            _sum_bits(branch_node, branch_n, n_rows[branch_node]) / n_rows
        )
        conditional_entropy = (
            _sum_bits(joint_node, joint_n, cell_n[joint_cell]) / n_rows
        )
        gain[:, attr] = split_info[:, attr] - conditional_entropy
    gain[gain <= NOISE_TOLERANCE * split_info] = 0.0
    return {
        "n_rows": n_rows,
        "n_classes": n_classes,
        "label": classes.take(cell_class[majority_idx]),
        "n_label": cell_n[majority_idx],
        "class_codes": cell_class[order],
        "class_sizes": cell_n[order],
        "n_values": n_values,
        "gains": gain,
        "ratios": np.divide(
            gain, split_info, out=np.full_like(gain, -1.0), where=n_values > 1
        ),
    }


def _choose_splits(
    stats: dict, thresholds: np.ndarray, max_depth: int, min_rows: float
) -> dict:
    """Return the best split or the stop reason for each node."""
    scores = np.rint(stats["ratios"] * 10.0**SCORE_DECIMALS)
    best_attr = scores.shape[1] - 1 - scores[:, ::-1].argmax(axis=1)
    best_idx = np.arange(len(best_attr)), best_attr
    depth = pc.count_substring(stats["node"], ":").to_numpy()
    all_constant = scores[best_idx] < 0
    stop_reasons = {
        "pure": stats["n_classes"] == 1,
        "max_depth": depth >= max_depth,
        "min_rows": stats["n_rows"] < min_rows,
        "exhausted": all_constant & (depth >= stats["width"].to_numpy()),
        "no_split": all_constant,
    }
    stop_masks = np.array(list(stop_reasons.values()))
    is_leaf = stop_masks.any(axis=0)
    return {
        "best": best_attr,
        "splits": ~is_leaf,
        "depth": depth,
        "split_attr": pa.array(best_attr, mask=is_leaf),
        "threshold": pa.array(
            thresholds[best_idx], mask=is_leaf | np.isnan(thresholds[best_idx])
        ),
        "gain": pa.array(stats["gains"][best_idx], mask=is_leaf),
        "gain_ratio": pa.array(stats["ratios"][best_idx], mask=is_leaf),
        "stop": pa.array(list(stop_reasons)).take(
            pa.array(stop_masks.argmax(axis=0), mask=~is_leaf)
        ),
    }


def _build_node_details(stats: dict, classes: pa.Array) -> dict:
    """Build list columns of each node's non-constant attribute scores and class counts."""

    def build_struct_lists(
        lengths: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), entries)

    is_candidate = stats["n_values"] > 1
    return {
        "candidates": build_struct_lists(
            is_candidate.sum(axis=1),
            attr=is_candidate.nonzero()[1],
            n_values=stats["n_values"][is_candidate],
            gain=stats["gains"][is_candidate],
            gain_ratio=stats["ratios"][is_candidate],
        ),
        "classes": build_struct_lists(
            stats["n_classes"],
            class_label=classes.take(stats["class_codes"]),
            n_class=stats["class_sizes"],
        ),
    }


def _build_child_nodes(
    parents: pa.Table, attr: np.ndarray, value: pa.Array
) -> pa.Table:
    for character, escaped in ESCAPES:
        value = pc.replace_substring(value, character, escaped)
    equals, colon = pa.array(["=", ":"], value.type)
    condition = pc.binary_join_element_wise(
        pa.array(attr).cast(value.type), value, equals
    )
    keys = pc.binary_join_element_wise(parents["node"], condition, colon)
    return parents.drop_columns("node").append_column("node", keys)
