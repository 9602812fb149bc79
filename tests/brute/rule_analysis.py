"""Reference implementations of rule mining, tree rebuilding, value grouping and explanations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from types import SimpleNamespace

from tests.brute import learning as ml
from tests.brute.tables import values_of
from tests.brute.trees_and_rules import matches, parse_rule, pruned_tree

ATTRS = range(7)


def _subsets(items):
    return [
        subset for size in range(len(items) + 1) for subset in combinations(items, size)
    ]


def mine_class_rules(t):
    counts = defaultdict(Counter)
    for (values, label), n in Counter(t.examples).items():
        for conditions in _subsets(list(enumerate(values))):
            counts[conditions][label] += n

    def confidence(conditions, label):
        return Fraction(counts[conditions][label], counts[conditions].total())

    for conditions, class_counts in counts.items():
        for label, n in class_counts.items():
            if (
                not conditions
                or 1000 * n < len(t.examples)
                or 5 * n < 4 * class_counts.total()
            ):
                continue
            rule_confidence = confidence(conditions, label)
            if all(
                rule_confidence > confidence(subset, label)
                for subset in _subsets(conditions)[:-1]
            ):
                rule = ":".join(
                    [*(f"{attr}={value}" for attr, value in conditions), label]
                )
                lift = float(rule_confidence / confidence((), label))
                yield rule, len(conditions), class_counts.total(), n, float(
                    rule_confidence
                ), lift


def rebuild_trees_from_rules(t):
    labels, children = {}, defaultdict(set)
    for line in (line for line in t.rule_lines if parse_rule(line.rule_text)):
        *conditions, label = filter(None, line.rule_text.split(":"))
        for depth in range(len(conditions) + 1):
            node = (line.rule_book, *conditions[:depth])
            labels.setdefault(node, set())
            children[node].update(conditions[depth : depth + 1])
        labels[node].add(label)
    lines = [
        SimpleNamespace(node=x, line_no=0, rule_text=":".join(x[1:]) + ":any")
        for x in labels
    ]
    rows_by_node = {
        x.node: rows
        for x, _, rows in matches(SimpleNamespace(rule_lines=lines), t.labelled)
    }

    for node, rows in rows_by_node.items():
        splits = {
            (cond[0], cond[3:] if cond[0] > "6" else "") for cond in children[node]
        }
        kind = {(1, 0): "leaf", (0, 1): "split"}.get(
            (len(labels[node]), len(splits)), "clash"
        )
        label = min(labels[node]) if kind == "leaf" else None
        uncovered = rows.difference(
            *(rows_by_node[(*node, cond)] for cond in children[node])
        )
        yield (
            *(node[0], ":".join(node[1:]), kind),
            int(min(splits)[0]) if kind == "split" else None,
            label,
            len(rows),
            label and sum(t.labelled[row_index].outcome == label for row_index in rows),
            len(uncovered) if splits else None,
        )


def value_groups(counts_by_value):
    def score(groups):
        return ml.score_branches(
            [sum(map(counts_by_value.get, g), Counter()) for g in groups]
        )

    groups = [[value] for value in sorted(counts_by_value)]
    min_gain = round(score(groups).gain / 2, 9)
    while len(groups) > 2:
        candidates = (
            sorted([a + b, *(group for group in groups if group not in (a, b))])
            for a, b in combinations(groups, 2)
        )
        scored = ((score(merged), merged) for merged in candidates)
        eligible = [
            (round(s.ratio, 9), x) for s, x in scored if round(s.gain, 9) >= min_gain
        ]
        ratio, best = max(
            eligible, key=lambda candidate: candidate[0], default=(-1, None)
        )
        if ratio < round(score(groups).ratio, 9):
            break
        groups = best
    return groups, score(groups).ratio


def group_attribute_values(t):
    for attr in ATTRS:
        branches = ml.group_by(ml.column(t.examples, attr), lambda cell: cell[0])
        groups, ratio = value_groups(
            {v: ml.classes(cells) for v, cells in branches.items()}
        )
        yield from (
            (attr, v, len(branches[v]), group[0], ratio)
            for group in groups
            for v in group
        )


def _explanation(root, values):
    predicted = root.end(values).label

    def expected_prob(node, subset):
        if node.attr in subset and values[node.attr] in node.children:
            return expected_prob(node.children[values[node.attr]], subset)
        if node.attr in subset or not node.children:
            return node.classes[predicted] / node.n_rows
        return (
            sum(c.n_rows * expected_prob(c, subset) for c in node.children.values())
            / node.n_rows
        )

    probs = {
        frozenset(subset): expected_prob(root, subset) for subset in _subsets(ATTRS)
    }
    for attr in ATTRS:
        shapley = sum(
            (probs[subset | {attr}] - probs[subset]) / (7 * math.comb(6, len(subset)))
            for subset in probs
            if attr not in subset
        )
        base_and_full_probs = probs[frozenset()], probs[frozenset(ATTRS)]
        yield attr, predicted, *base_and_full_probs, (
            shapley if abs(shapley) >= 1e-9 else 0.0
        )


def explain_predictions(t):
    explain = cache(lambda values: list(_explanation(t.limited_tree, values)))
    claims = t.new_claims if t.examples else []
    return [
        (claim.claim_id, *row) for claim in claims for row in explain(values_of(claim))
    ]


def fewest_changes_to_class(t):
    def build_counterfactual(leaf, values):
        unmet = [
            f"{a}={value}" for a, value in sorted(leaf.conditions) if values[a] != value
        ]
        return len(unmet), -leaf.n_rows, leaf.rule(), ":".join(unmet)

    for label, leaves in ml.group_by(
        ml.leaves(pruned_tree(t)), lambda leaf: leaf.label
    ).items():
        for claim in t.new_claims:
            values = values_of(claim)
            n_changes, _, rule, changes = min(
                build_counterfactual(leaf, values) for leaf in leaves
            )
            yield claim.claim_id, label, rule, n_changes, changes
