"""Interpretable decision trees and rules from large labelled tables, on Apache Spark.

The top-level API covers learning rules from delimited text or a DataFrame. See
:mod:`gaintree.operators` for evaluation, pruning, rule books and ensembles, and
:mod:`gaintree.streaming` for streaming.
"""

from gaintree.model import TreeModel, fit_tree
from gaintree.operators.discretize import binarize, discretize, fit_thresholds
from gaintree.operators.holdout import holdout_split, numbered_holdout
from gaintree.operators.levels import Limits
from gaintree.operators.parsing import (
    TextFormat,
    drop_header,
    drop_id,
    numeric_columns,
    to_labeled_table,
)
from gaintree.operators.reshape import melt_attributes, pivot_attributes, split_rows
from gaintree.operators.scores import (
    attribute_scores,
    best_attribute,
    branch_entropy,
    branch_sizes,
    class_counts,
    class_entropy,
    gain_ratio,
    information_gain,
    node_purity,
    split_info,
    value_class_counts,
)
from gaintree.operators.thresholds import (
    best_threshold,
    candidate_thresholds,
    threshold_scores,
)
from gaintree.operators.tree import tree_rules
from gaintree.operators.windows import index_rows
from gaintree.sources.text import read_delimited, write_rows, write_rules

__all__ = [
    "Limits",
    "TextFormat",
    "TreeModel",
    "attribute_scores",
    "best_attribute",
    "best_threshold",
    "binarize",
    "branch_entropy",
    "branch_sizes",
    "candidate_thresholds",
    "class_counts",
    "class_entropy",
    "discretize",
    "fit_thresholds",
    "fit_tree",
    "gain_ratio",
    "holdout_split",
    "index_rows",
    "information_gain",
    "melt_attributes",
    "node_purity",
    "numbered_holdout",
    "pivot_attributes",
    "split_info",
    "split_rows",
    "threshold_scores",
    "tree_rules",
    "value_class_counts",
    "write_rules",
]
