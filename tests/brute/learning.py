"""Reference implementations of scores, cuts and trees, computed directly from their definitions.

An *example* is a ``(values, label)`` pair, where ``values`` is a tuple of attribute values.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def entropy(counts):
    counts = [n for n in counts if n > 0]
    total = sum(counts)
    return (
        -sum(n / total * math.log2(n / total) for n in counts)
        if len(counts) > 1
        else 0.0
    )


def snap_to_zero(value):
    return 0.0 if abs(value) < 1e-12 else value


def majority_class(counts):
    return min(counts, key=lambda label: (-counts[label], label))


def classes(examples):
    return Counter(label for _, label in examples)


@dataclass
class Score:
    n_values: int
    gain: float
    split_info: float

    @property
    def ratio(self):
        return self.gain / self.split_info if self.n_values > 1 else None


def score_branches(branches):
    """Score a split given one ``Counter`` of class labels per branch."""
    branches = [branch for branch in branches if branch]
    parent_counts = sum(branches, Counter())
    conditional_entropy = sum(
        b.total() / parent_counts.total() * entropy(b.values()) for b in branches
    )
    gain = snap_to_zero(entropy(parent_counts.values()) - conditional_entropy)
    return Score(len(branches), gain, entropy([b.total() for b in branches]))


def score(examples, *attrs):
    """Score a single attribute, or several attributes jointly."""
    branches = group_by(
        examples, lambda example: tuple(example[0][attr] for attr in attrs)
    )
    return score_branches([classes(branch) for branch in branches.values()])


def rank_attributes(examples):
    """Return ``(attribute index, score)`` pairs sorted by descending gain ratio."""
    n_attributes = len(examples[0][0]) if examples else 0
    scores = [(attr, score(examples, attr)) for attr in reversed(range(n_attributes))]
    return sorted(
        scores, key=lambda s: 1 if s[1].ratio is None else -round(s[1].ratio, 9)
    )


def is_finite(value):
    return value is not None and math.isfinite(value)


@dataclass
class Cut:
    threshold: float
    left: Counter
    right: Counter
    score: Score


def cuts(points, missing_branch=False):
    """Return all candidate cuts for ``(numeric value, label)`` pairs."""
    missing = (
        classes(p for p in points if not is_finite(p[0]))
        if missing_branch
        else Counter()
    )
    finite_points = [point for point in points if is_finite(point[0])]
    by_value = group_by(finite_points, lambda point: float(point[0]))
    candidates = []
    left = Counter()
    total = classes(finite_points)
    for low, high in pairwise(sorted(by_value)):
        left = left + classes(by_value[low])
        right = total - left
        candidates.append(
            Cut((low + high) / 2, left, right, score_branches([left, right, missing]))
        )
    return candidates


def best_cut(points, metric="ratio", missing_branch=False):
    return max(
        cuts(points, missing_branch),
        key=lambda cut: (round(getattr(cut.score, metric), 9), cut.threshold),
        default=None,
    )


def intervals(points, low=None, high=None):
    """Discretize by minimum description length; return each interval's bounds, size and label."""

    def encoding_cost(counts):
        return len(counts) * entropy(counts.values())

    counts = classes(points)
    n = len(points)
    cut = best_cut(points, "gain")
    if cut:
        cost = (
            math.log2(n - 1) + math.log2(3 ** len(counts) - 2) - encoding_cost(counts)
        )
        if n * cut.score.gain > cost + encoding_cost(cut.left) + encoding_cost(
            cut.right
        ):
            left = [point for point in points if point[0] <= cut.threshold]
            right = [point for point in points if point[0] > cut.threshold]
            return intervals(left, low, cut.threshold) + intervals(
                right, cut.threshold, high
            )
    return [(low, high, n, majority_class(counts))]


def column(examples, attr):
    return [(values[attr], label) for values, label in examples]


def print_double(value):
    if not math.isfinite(value):
        return "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return np.format_float_positional(value, trim="0")
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def bin_of(value, threshold):
    if not is_finite(value):
        return None
    if threshold is None:
        return print_double(value + 0.0)
    return (">" if value > threshold else "<") + print_double(threshold)


def fit_thresholds(examples, attrs):
    best_cuts = {attr: best_cut(column(examples, attr)) for attr in attrs}
    return {attr: cut and cut.threshold for attr, cut in best_cuts.items()}


def bin_examples(examples, thresholds):
    def bin_value(attr, value):
        return (bin_of(value, thresholds[attr]) or "?") if attr in thresholds else value

    return [
        (tuple(bin_value(*cell) for cell in enumerate(values)), y)
        for values, y in examples
    ]


@dataclass
class Node:
    conditions: tuple
    examples: list
    stop: str | None = None
    attr: int | None = None
    rivals: list = field(default_factory=list)
    children: dict = field(default_factory=dict)

    def __post_init__(self):
        self.classes = classes(self.examples)
        self.label = majority_class(self.classes)
        self.n_rows, self.n_label = len(self.examples), self.classes[self.label]
        self.depth = len(self.conditions)
        self.path = self.named_path(None)

    def named_path(self, names):
        return ":".join(
            f"{names[a] if names else a}={value}" for a, value in self.conditions
        )

    def rule(self, names=None):
        return f"{self.named_path(names)}:{self.label}"

    def trail(self, values):
        """Return the nodes on a row's decision path, starting at this node."""
        child = self.children.get(values[self.attr]) if self.children else None
        return [self, *(child.trail(values) if child else [])]

    def end(self, values):
        return self.trail(values)[-1]


def grow(examples, max_depth=math.inf, min_rows=0, conditions=()):
    """Build a gain-ratio tree and return its root, or None if there are no examples."""
    if not examples:
        return None
    node = Node(conditions, examples)
    if len(node.classes) == 1:
        node.stop = "pure"
    elif node.depth >= max_depth:
        node.stop = "max_depth"
    elif node.n_rows < min_rows:
        node.stop = "min_rows"
    elif not (
        candidates := [
            entry for entry in rank_attributes(examples) if entry[1].n_values > 1
        ]
    ):
        node.stop = "exhausted" if node.depth == len(examples[0][0]) else "no_split"
    else:
        node.rivals, node.attr = candidates, candidates[0][0]
        for value, branch in group_by(
            examples, lambda example: example[0][node.attr]
        ).items():
            path = (*conditions, (node.attr, value))
            node.children[value] = grow(branch, max_depth, min_rows, path)
    return node


def nodes(root):
    if root is None:
        return []
    return [root, *(node for child in root.children.values() for node in nodes(child))]


def leaves(root):
    return [node for node in nodes(root) if not node.children]


def n_correct(root, examples):
    return sum(root.end(values).label == label for values, label in examples)


def error_bound(n, errors, z=0.69):
    return (
        errors + z * z / 2 + z * math.sqrt(errors * (n - errors) / n + z * z / 4)
    ) / (n + z * z)


def training_size(n):
    return max(0, (n - 1) - (n - 1) // 3)
