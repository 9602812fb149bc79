"""Brute-force reference results for the plans that train, evaluate and apply trees and rules."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, timedelta
from functools import cache
from itertools import combinations, product
from types import SimpleNamespace

from tests.brute import learning as ml
from tests.brute.scores_and_cuts import contingency
from tests.brute.tables import (
    CATEGORICAL,
    NUMERIC_ATTRS,
    category,
    examples_of,
    number,
    values_of,
)


def _node_stats(node):
    return node.label, node.n_rows, node.n_label


def _rules(root, names=None):
    return [(leaf.rule(names), leaf.n_rows, leaf.n_label) for leaf in ml.leaves(root)]


def fit_tree(t):
    for n in ml.nodes(t.tree):
        gain_ratio = n.rivals[0][1].ratio if n.rivals else None
        yield n.path, n.depth, n.attr, gain_ratio, *_node_stats(n), n.stop


def fit_tree_limited(t):
    return [
        (n.path, n.depth, n.attr, *_node_stats(n), n.stop)
        for n in ml.nodes(t.limited_tree)
    ]


def fit_tree_binned(t):
    return [
        (n.path, n.depth, n.attr, *_node_stats(n), n.stop)
        for n in ml.nodes(t.binned_tree)
    ]


def fit_trees_per_office(t):
    for office_id, claims in t.by_office.items():
        for n in ml.nodes(ml.grow(examples_of(claims))):
            yield office_id, n.path, n.attr, *_node_stats(n), n.stop


def fit_tree_joined_offices(t):
    offices = {
        o.office_id: (category(o.area), category(o.office_kind)) for o in t.offices
    }
    examples = [
        (values_of(c)[:6] + offices.get(c.office_id, ("?", "?")), c.outcome)
        for c in t.labelled
    ]
    return _rules(ml.grow(examples), [*CATEGORICAL[:6], "area", "office_kind"])


def fit_tree_from_cells(t):
    top_attrs = sorted(
        [a for a, s in ml.rank_attributes(t.dense_records) if s.n_values > 1][:6]
    )
    examples = [
        (tuple(values[attr] for attr in top_attrs), y) for values, y in t.dense_records
    ]
    return _rules(ml.grow(examples), top_attrs)


def fit_tree_node_thresholds(t):
    def score_splits(examples):
        for attr in range(7):
            if (score := ml.score(examples, attr)).n_values > 1:
                yield round(score.ratio, 9), attr, None
        for attr in NUMERIC_ATTRS:
            if cut := ml.best_cut(ml.column(examples, attr), missing_branch=True):
                yield round(cut.score.ratio, 9), attr, cut.threshold

    def assign_branch(value, threshold):
        if threshold is None:
            return value
        return (
            "?" if not ml.is_finite(value) else "low" if value <= threshold else "high"
        )

    def grow_subtree(node):
        can_split = len(node.classes) > 1 and node.depth < 6 and node.n_rows >= 50
        _, attr, threshold = max(
            score_splits(node.examples) if can_split else [], default=(0, None, None)
        )
        yield node.path, attr, threshold, *_node_stats(node)
        if attr is not None:
            branches = ml.group_by(
                node.examples, lambda e: assign_branch(e[0][attr], threshold)
            )
            for name, examples in branches.items():
                yield from grow_subtree(
                    ml.Node((*node.conditions, (attr, name)), examples)
                )

    return grow_subtree(ml.Node((), t.mixed_examples)) if t.examples else []


def fit_tree_missing_weights(t):
    def sum_by_class(rows):
        weights = Counter()
        for _, label, weight in rows:
            weights[label] += weight
        return weights

    def score_splits(rows, total):
        for attr in range(7):
            branches = {
                v: sum_by_class(b)
                for v, b in ml.group_by(rows, lambda r, a=attr: r[0][a]).items()
            }
            non_null = [
                weights for value, weights in branches.items() if value is not None
            ]
            if len(non_null) > 1:
                gain = (
                    ml.score_branches(non_null).gain
                    * sum(b.total() for b in non_null)
                    / total
                )
                split_info = ml.entropy(
                    [weights.total() for weights in branches.values()]
                )
                yield round(ml.snap_to_zero(gain) / split_info, 9), attr

    def grow_subtree(rows, path):
        weights = sum_by_class(rows)
        total = weights.total()
        can_split = len(weights) > 1 and len(path) < 4 and round(total, 6) >= 50
        _, attr = max(score_splits(rows, total) if can_split else [], default=(0, None))
        yield ":".join(path), attr, ml.majority_class(
            {y: round(w, 6) for y, w in weights.items()}
        ), total
        if attr is not None:
            branches = ml.group_by(rows, lambda row: row[0][attr])
            null_rows = branches.pop(None, [])
            non_null_weight = total - sum_by_class(null_rows).total()
            for value, branch_rows in branches.items():
                fraction = sum_by_class(branch_rows).total() / non_null_weight
                reweighted_rows = [
                    (values, label, w * fraction) for values, label, w in null_rows
                ]
                yield from grow_subtree(
                    branch_rows + reweighted_rows, [*path, f"{attr}={value}"]
                )

    rows = [
        ([getattr(c, name) for name in CATEGORICAL], c.outcome, 1.0) for c in t.labelled
    ]
    return grow_subtree(rows, []) if rows else []


def resume_tree_training(t):
    return [
        (n.path, n.attr, *_node_stats(n), 1 if n.depth <= 2 else 2)
        for n in ml.nodes(t.tree)
    ]


def node_split_candidates(t):
    for node in ml.nodes(t.tree):
        for rank, (attr, score) in enumerate(node.rivals, 1):
            yield node.path, attr, score.n_values, score.gain, score.ratio, rank


def attribute_importance(t):
    for attr in range(7):
        splits = [node for node in ml.nodes(t.tree) if node.attr == attr]
        gain = sum(
            node.rivals[0][1].gain * node.n_rows / t.tree.n_rows for node in splits
        )
        yield attr, len(splits), min(
            (n.depth for n in splits), default=None
        ), ml.snap_to_zero(gain)


def readable_rules(t):
    return [
        (n.rule(CATEGORICAL), n.n_rows, n.n_label, n.stop)
        for n in ml.leaves(t.limited_tree)
    ]


def write_rules(t):
    return [(leaf.rule(),) for leaf in ml.leaves(t.tree)]


def export_pure_rules(t):
    pure_leaves = (
        leaf for leaf in ml.leaves(t.tree) if leaf.stop == "pure" and leaf.depth < 7
    )
    return [
        (leaf.rule(), leaf.rule(CATEGORICAL), leaf.depth, leaf.n_rows)
        for leaf in pure_leaves
    ]


def pruned_tree(t):
    def prune(node):
        leaf_error = node.n_rows * ml.error_bound(
            node.n_rows, node.n_rows - node.n_label
        )
        subtree_error = sum(prune(child) for child in node.children.values())
        if node.children and leaf_error > subtree_error + 1e-6:
            return subtree_error
        node.children = {}
        return leaf_error

    if root := ml.grow(t.examples):
        prune(root)
    return root


def prune_pessimistic(t):
    return _rules(pruned_tree(t))


def prune_reduced_error(t):
    def prune(node, test):
        for value, child in node.children.items():
            prune(
                child, [example for example in test if example[0][node.attr] == value]
            )
        if ml.classes(test)[node.label] >= ml.n_correct(node, test):
            node.children = {}
        node.n_test, node.n_errors = len(test), len(test) - ml.n_correct(node, test)

    if root := ml.grow(examples_of(t.train)):
        prune(root, examples_of(t.test))
    return [
        (n.path, n.label, not n.children, n.n_test, n.n_errors) for n in ml.nodes(root)
    ]


def holdout_confusion_matrix(t):
    train = examples_of(t.train, numbers=True)
    test = examples_of(t.test, numbers=True)
    thresholds = ml.fit_thresholds(train, NUMERIC_ATTRS)
    root = ml.grow(ml.bin_examples(train, thresholds))
    counts = Counter(
        (y, root.end(x).label) for x, y in ml.bin_examples(test, thresholds) if root
    )
    return [(*pair, n) for pair, n in counts.items()]


def holdout_class_auc(t):
    root = ml.grow(examples_of(t.train))
    routed = [(root.end(values), y) for values, y in examples_of(t.test) if root]
    for label in {y for _, y in routed}:
        positive = Counter(n.classes[label] / n.n_rows for n, y in routed if y == label)
        negative = Counter(n.classes[label] / n.n_rows for n, y in routed if y != label)
        u_statistic = sum(
            positive[p] * negative[n] * ((p > n) + (p == n) / 2)
            for p in positive
            for n in negative
        )
        n_pairs = positive.total() * negative.total()
        yield label, positive.total(), negative.total(), (
            u_statistic / n_pairs if n_pairs else None
        )


def tune_tree_limits(t):
    results = []
    for max_depth, min_rows in product(range(8), (2, 20, 200)) if t.train else []:
        root = ml.grow(examples_of(t.train), max_depth, min_rows)
        results.append(
            (
                max_depth,
                min_rows,
                len(ml.leaves(root)),
                ml.n_correct(root, examples_of(t.test)),
            )
        )
    best = max(results, key=lambda r: (r[3], -r[2], -r[0], r[1]), default=None)
    return [(*result, result == best) for result in results]


def cross_validate_tree(t):
    for fold in range(5):
        test = examples_of(c for c in t.labelled if c.claim_id % 5 == fold)
        root = ml.grow(examples_of(c for c in t.labelled if c.claim_id % 5 != fold))
        if root and test:
            n_correct = ml.n_correct(root, test)
            n_leaves = len(ml.leaves(root))
            yield fold, root.n_rows, len(
                test
            ), root.attr, n_leaves, n_correct, n_correct / len(test)


def quarterly_backtest(t):
    def truncate_to_quarter(timestamp):
        return date(timestamp.year, (timestamp.month - 1) // 3 * 3 + 1, 1)

    for start, claims in ml.group_by(
        t.labelled, lambda c: truncate_to_quarter(c.filed_at)
    ).items():
        train_claims = (
            c for c in t.labelled if max(c.filed_at, c.received_at).date() < start
        )
        test = examples_of(claims)
        if root := ml.grow(examples_of(train_claims)):
            n_majority = ml.classes(test)[root.label]
            yield start, root.n_rows, len(test), ml.n_correct(root, test), n_majority


def score_new_claims(t):
    rows = [
        (values_of(c, numbers=True), c.claim_id) for c in t.new_claims if t.examples
    ]
    for values, claim_id in ml.bin_examples(rows, t.thresholds):
        node = t.binned_tree.end(values)
        yield claim_id, node.label, node.path, node.n_label / node.n_rows, not node.children


def stream_score_claims(t):
    routed = ((claim, t.tree.end(values_of(claim))) for claim in t.new_claims if t.tree)
    return [
        (claim.claim_id, node.label, node.path, not node.children)
        for claim, node in routed
    ]


def unseen_branch_report(t):
    seen = {cell for values, _ in t.examples for cell in enumerate(values)}
    routed = (
        (values, t.tree.end(values))
        for values in map(values_of, t.new_claims)
        if t.tree
    )
    unseen_counts = Counter(
        (n.path, values[n.attr], n.attr) for values, n in routed if n.children
    )
    return [
        (path, v, attr, n, (attr, v) in seen)
        for (path, v, attr), n in unseen_counts.items()
    ]


def node_drift(t):
    visits = [
        (node, values[node.attr])
        for values in map(values_of, t.new_claims if t.tree else [])
        for node in t.tree.trail(values)
        if node.children
    ]
    for node_visits in ml.group_by(visits, lambda visit: visit[0].conditions).values():
        node, new = node_visits[0][0], ml.classes(node_visits)
        old = Counter({value: child.n_rows for value, child in node.children.items()})
        tv_distance = (
            sum(abs(old[v] / old.total() - new[v] / new.total()) for v in old | new) / 2
        )
        yield node.path, node.n_rows, new.total(), ml.snap_to_zero(tv_distance)


def naive_bayes_baseline(t):
    class_counts = ml.classes(t.examples)
    counts = Counter({cell[:3]: cell[3] for cell in contingency(t.examples)})
    domains = [{values[attr] for values, _ in t.examples} for attr in range(7)]
    for claim in t.new_claims if class_counts else []:
        scores = {label: n / class_counts.total() for label, n in class_counts.items()}
        for (attr, value), y in product(enumerate(values_of(claim)), class_counts):
            if value in domains[attr]:
                scores[y] *= (counts[attr, value, y] + 1) / (
                    class_counts[y] + len(domains[attr])
                )
        total = sum(scores.values())
        predicted = ml.majority_class(
            {y: round(score / total, 9) for y, score in scores.items()}
        )
        yield claim.claim_id, predicted, scores[predicted] / total


@cache
def parse_rule(text):
    """Parse a rule into (conditions, class label), or return None if it is malformed."""
    body, colon, label = text.rpartition(":")
    if not colon or not label or "=" in label:
        return None
    conditions = []
    for part in body.split(":") if body else []:
        if re.match("[0-6]=", part):
            conditions.append((int(part[0]), "=", part[2:]))
        elif re.match("[7-9]=[<>]", part) and number(part[3:]) is not None:
            conditions.append((int(part[0]), part[2], number(part[3:])))
        else:
            return None
    return conditions, label


def matches(t, claims):
    """Yield each rule line with its class label and the indices of the claims it matches."""
    rows = [values_of(claim, numbers=True) for claim in claims]

    def satisfies_condition(value, op, operand):
        if op == "=":
            return value == operand
        return ml.is_finite(value) and (value > operand) == (op == ">")

    @cache
    def find_matching_indices(attr, op, operand):
        return {
            i
            for i, row in enumerate(rows)
            if satisfies_condition(row[attr], op, operand)
        }

    all_indices = set(range(len(rows)))
    for line in sorted(t.rule_lines, key=lambda line: line.line_no):
        conditions, label = parse_rule(line.rule_text) or ([], None)
        indices = all_indices.intersection(
            *(find_matching_indices(*c) for c in conditions)
        )
        yield line, label, indices if label else ()


def _match_rules_by_claim(t):
    rule_matches = (
        (line.rule_book, index, line.line_no, label)
        for line, label, indices in matches(t, t.new_claims)
        for index in indices
    )
    return ml.group_by(rule_matches, lambda match: match[:2])


def apply_rule_books(t):
    matches_by_claim = _match_rules_by_claim(t)
    rule_books = {line.rule_book for line in t.rule_lines}
    for book, (index, claim) in product(rule_books, enumerate(t.new_claims)):
        matched = matches_by_claim.get((book, index), [])
        yield book, claim.claim_id, len(matched), *(
            matched[0][2:] if matched else (None, None)
        )


def audit_rule_books(t):
    for line, label, indices in matches(t, t.labelled):
        n_correct = sum(t.labelled[index].outcome == label for index in indices)
        metrics = (
            len(indices),
            n_correct,
            n_correct / len(indices) if indices else None,
        )
        yield line.rule_book, line.line_no, bool(label), *(
            metrics if label else [None] * 3
        )


def rule_conflicts(t):
    conflict_counts = Counter(
        (a[0], a[2], b[2])
        for rule_matches in _match_rules_by_claim(t).values()
        for a, b in combinations(rule_matches, 2)
        if a[3] != b[3]
    )
    return [(*pair, n) for pair, n in conflict_counts.items()]


def simplify_tree_rules(root, examples):
    @cache
    def find_matching_indices(attr, value):
        return {
            index for index, (values, _) in enumerate(examples) if values[attr] == value
        }

    @cache
    def count_matches_and_errors(conditions, label):
        index_sets = [find_matching_indices(*c) for c in conditions] or [
            set(range(len(examples)))
        ]
        indices = set.intersection(*index_sets)
        return len(indices), sum(examples[index][1] != label for index in indices)

    def estimate_error(conditions, label):
        return round(ml.error_bound(*count_matches_and_errors(conditions, label)), 9)

    def prune_rule(conds, label):
        while len(conds) > 1:
            min_error, _, pruned = min(
                (estimate_error(conds - {c}, label), -c[0], conds - {c}) for c in conds
            )
            if min_error > estimate_error(conds, label):
                break
            conds = pruned
        return conds, label

    rule_counts = Counter(
        prune_rule(frozenset(n.conditions), n.label) for n in ml.leaves(root)
    )
    for (conditions, label), n_leaves in rule_counts.items():
        path = ":".join(f"{attr}={value}" for attr, value in sorted(conditions))
        yield f"{path}:{label}", *count_matches_and_errors(conditions, label), n_leaves


def shorten_rules(t):
    return simplify_tree_rules(t.limited_tree, t.examples)


def _apply_reviews(t):
    """Merge the latest reviews and yield (claim, review ID, change type), skipping withdrawals."""
    existing = {claim.claim_id: claim for claim in t.claims}
    for claim_id, claim in ({c.claim_id: c for c in t.new_claims} | existing).items():
        review = t.latest_reviews.get(claim_id)
        if review is None and claim_id in existing:
            yield claim, None, "kept"
        elif review and review.review_kind == "decide":
            change = "inserted"
            if claim_id in existing:
                change = "kept" if claim.outcome == review.outcome else "updated"
            reviewed_claim = SimpleNamespace(
                **vars(claim) | {"outcome": review.outcome}
            )
            yield reviewed_claim, review.review_id, change


def merge_claim_reviews(t):
    return [
        (c.claim_id, c.office_id, c.cause, c.outcome, *rest)
        for c, *rest in _apply_reviews(t)
    ]


def stream_revised_counts(t):
    return contingency(
        examples_of(c for c, _, change in _apply_reviews(t) if change != "inserted")
    )


def retrain_and_diff_rules(t):
    old, new = (
        {
            leaf.path: (leaf.label, leaf.n_rows)
            for leaf in ml.leaves(ml.grow(examples_of(claims)))
        }
        for claims in (
            {c.claim_id: c for c in t.claims}.values(),
            [c for c, _, _ in _apply_reviews(t)],
        )
    )
    for path in old | new:
        change = "added" if path not in old else "removed" if path not in new else None
        change = change or ("same" if old[path][0] == new[path][0] else "relabelled")
        yield path, *old.get(path, (None, None)), *new.get(path, (None, None)), change


def stream_prediction_feedback(t):
    claims = {claim.claim_id: claim for claim in t.new_claims if t.examples}
    feedback = []
    for review in {review.review_id: review for review in t.claim_reviews}.values():
        claim = claims.get(review.claim_id)
        is_decision = review.review_kind == "decide" and review.outcome is not None
        in_window = (
            claim
            and timedelta() <= review.reviewed_at - claim.filed_at <= timedelta(30)
        )
        if is_decision and in_window:
            predicted = t.limited_tree.end(values_of(claim)).label
            feedback.append(((review.reviewed_at.date(), predicted), review.outcome))
    for (day, predicted), group in ml.group_by(feedback, lambda row: row[0]).items():
        yield day, predicted, len(group), ml.classes(group)[predicted]
